WITH keyed AS (
    SELECT * FROM usable
    QUALIFY tick_id = max(tick_id) OVER (PARTITION BY symbol, event_time, source)
)
SELECT symbol, date_trunc('hour', event_time) AS window_start,
    date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
    avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
    sum(volume) FILTER (counted_volume > 0) AS total_volume,
    100 * (last(price ORDER BY event_time, tick_id) - first(price ORDER BY event_time, tick_id))
        / first(price ORDER BY event_time, tick_id) AS price_change
FROM keyed
GROUP BY ALL
