-- The first page of recent alerts.
SELECT *, row_number() OVER (ORDER BY event_time DESC, alert_id DESC) AS place
FROM alerts
WHERE event_time >= (SELECT max(arrived_at) FROM all_alerts) - INTERVAL 24 HOUR
QUALIFY place <= 100
