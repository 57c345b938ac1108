-- The serving store's anomaly table.
SELECT message_id, coalesce(texts['symbol'], '') AS symbol,
    coalesce(texts['alert_type'], 'UNKNOWN') AS alert_type,
    coalesce(texts['alert_type'], 'Unknown') || ' detected for '
        || coalesce(texts['symbol'], 'Unknown') AS description,
    if(alert_type = 'VOLATILITY_SPIKE', 'high', 'medium') AS severity,
    if('timestamp' IN present, strict_times['timestamp'], arrived_at) AS event_time,
    payload AS metadata
FROM messages
WHERE carries = 'alert' AND is_object AND event_time IS NOT NULL
    AND (texts['symbol'] IS NOT NULL OR 'symbol' NOT IN present)
    AND (json_type(doc -> 'alert_type') = 'VARCHAR' OR 'alert_type' NOT IN present)
    AND length(symbol) <= 20 AND length(alert_type) <= 50
