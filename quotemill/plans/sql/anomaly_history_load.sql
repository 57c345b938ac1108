SELECT message_id, texts['symbol'] AS symbol,
    coalesce(texts['alert_type'], 'UNKNOWN') AS anomaly_type,
    if(anomaly_type = 'VOLATILITY_SPIKE', 'high', 'medium') AS severity,
    coalesce(texts['alert_type'], 'Unknown') || ' detected for ' || symbol AS description,
    coalesce(numbers['confidence'], 0.8) AS confidence_score,
    coalesce(if(clocks['timestamp'] <> 0, repaired['timestamp'], NULL), arrived_at) AS event_time,
    payload AS metadata
FROM messages
WHERE carries = 'alert' AND symbol <> '' AND 'confidence' NOT IN unsound
