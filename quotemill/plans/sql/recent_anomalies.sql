SELECT place::INT AS list_rank, alert_id, symbol, coalesce(alert_type, 'UNKNOWN') AS alert_type,
    coalesce(newest_alerts.alert_type, 'Unknown') || ' detected for ' || symbol AS description,
    if(alert_type = 'VOLATILITY_SPIKE', 'high', 'medium') AS severity, event_time
FROM newest_alerts
