SELECT 'ticks' AS dataset, true AS present, count(*) AS row_count,
    max(event_time) AS newest_time, max(arrived_at) AS newest_arrival
FROM all_ticks
UNION ALL
SELECT 'indicator_inbox', true, count(*), max(processed_at), max(arrived_at) FROM readings
UNION ALL
SELECT 'alert_inbox', true, count(*), max(event_time), max(arrived_at) FROM all_alerts
UNION ALL
SELECT 'price_aggregates', false, NULL, NULL, NULL
