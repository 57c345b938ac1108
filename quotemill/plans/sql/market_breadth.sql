WITH last_changes AS (
    SELECT date_trunc('hour', event_time) AS hour_start, symbol,
        last(price_change_24h ORDER BY event_time, snapshot_id) AS change
    FROM snapshots
    WHERE isfinite(price_change_24h)
    GROUP BY ALL
)
SELECT hour_start, count(*) FILTER (change > 0) AS up_symbols,
    count(*) FILTER (change < 0) AS down_symbols, count(*) FILTER (change = 0) AS flat_symbols,
    median(change) AS median_change
FROM last_changes
GROUP BY ALL
