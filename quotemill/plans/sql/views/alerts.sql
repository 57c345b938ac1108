-- Alerts with a symbol.
SELECT * FROM all_alerts WHERE symbol <> ''
