WITH points AS (
    SELECT symbol, event_time, quote_volatility AS volatility FROM quotes
    UNION ALL
    SELECT symbol, period_start, volatility FROM tick_candles WHERE period_minutes IN (5, 60, 1440)
)
SELECT symbol, avg(volatility) AS avg_volatility, max(volatility) AS max_volatility,
    min(volatility) AS min_volatility, stddev_pop(volatility) AS volatility_stddev,
    count(*) AS data_points
FROM points, last_tick
WHERE event_time >= as_of - INTERVAL 24 HOUR
GROUP BY ALL
