WITH grid AS (
    SELECT date_trunc('hour', as_of) - to_hours(back) AS hour_start
    FROM last_tick, range(168) AS steps (back)
)
SELECT symbol, hour_start, arg_max(price, (event_time, tick_id)) AS close_price,
    max(event_time) AS quoted_at, count(*) FILTER (event_time >= hour_start) AS tick_count,
    tick_count = 0 AS carried
FROM grid
JOIN usable ON event_time < hour_start + INTERVAL 1 HOUR
GROUP BY symbol, hour_start
