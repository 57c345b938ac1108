WITH kept AS (
    SELECT *, time_bucket(INTERVAL 20 SECOND, event_time) AS bucket_start
    FROM usable
    QUALIFY max(event_time) OVER (PARTITION BY symbol ORDER BY tick_id)
        < bucket_start + INTERVAL 20500 MILLISECOND
)
SELECT symbol, bucket_start, count(*) AS price_count,
    last(price ORDER BY event_time, tick_id) AS current_price,
    list_avg(list(price ORDER BY event_time DESC, tick_id DESC)[1:14]) AS sma
FROM kept
GROUP BY ALL
