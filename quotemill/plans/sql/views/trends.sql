-- The trend calls of snapshots and alerts.
SELECT 'snapshot' AS origin, snapshot_id AS origin_id, symbol,
    if(isfinite(price_change_24h) AND price_change_24h > 0, 'up', 'down') AS trend_direction,
    least(if(isfinite(price_change_24h), abs(price_change_24h), 0) / 100, 1) AS strength,
    0.8::DOUBLE AS confidence, event_time AS start_time,
    if(isfinite(volume_24h), volume_24h, 0) AS volume,
    if(isfinite(market_cap), market_cap, 0) AS market_cap
FROM snapshots
WHERE isfinite(current_price)
UNION ALL
SELECT 'alert', alert_id, symbol,
    CASE WHEN alert_type IS DISTINCT FROM 'VOLATILITY_SPIKE' THEN 'sideways'
        WHEN isfinite(price_change) AND price_change > 0 THEN 'bullish' ELSE 'bearish' END,
    least(if(isfinite(price_change), abs(price_change), 0) / 10, 1),
    if(isfinite(confidence), confidence, 0.7), event_time, NULL, NULL
FROM alerts
