WITH pooled AS (
    SELECT symbol, event_time, 0 AS kind, tick_id AS id, price, volume FROM quotes
    UNION ALL
    SELECT symbol, event_time, 1, snapshot_id, current_price, volume_24h
    FROM snapshots
    WHERE isfinite(current_price)
)
SELECT symbol, period_minutes, time_bucket(to_minutes(period_minutes), event_time) AS period_start,
    first(price ORDER BY event_time, kind, id) AS open_price,
    last(price ORDER BY event_time, kind, id) AS close_price,
    max(price) AS high_price, min(price) AS low_price, avg(price) AS avg_price,
    sum(if(isfinite(volume), volume, 0)) AS volume,
    if(min(price) = max(price), 0, stddev_pop(price)) AS volatility
FROM pooled, unnest([5, 60, 1440]) AS periods (period_minutes)
GROUP BY ALL
