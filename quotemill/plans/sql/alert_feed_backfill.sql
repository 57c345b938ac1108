WITH windows AS (
    SELECT symbol, last(tick_id ORDER BY event_time, tick_id) AS last_id,
        max(event_time) AS last_time,
        list(volume ORDER BY event_time, tick_id) FILTER (counted_volume > 0) AS v
    FROM quotes
    GROUP BY symbol, time_bucket(INTERVAL 30 SECOND, event_time)
)
SELECT 'PRICE_MOVEMENT' AS alert_type, tick_id, symbol, event_time, price_change,
    NULL::DOUBLE AS volume_ratio, 'medium' AS severity
FROM quotes
WHERE quote_volatility > 1.5
UNION ALL
SELECT 'VOLATILITY_SPIKE', tick_id, symbol, event_time, abs(price_change), NULL, 'high'
FROM quotes
WHERE quote_volatility > 2.5
UNION ALL
SELECT 'VOLUME_SPIKE', last_id, symbol, last_time, NULL, v[-1] / list_avg(v), 'medium'
FROM windows
WHERE v[-1] > 1.2 * list_avg(v)
