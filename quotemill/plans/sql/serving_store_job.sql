SELECT target_table, symbol, count(*) AS row_count
FROM (
    SELECT 'prices' AS target_table, symbol FROM stored_prices
    UNION ALL
    SELECT 'indicators', symbol FROM stored_indicators
    UNION ALL
    SELECT 'anomalies', symbol FROM stored_anomalies)
GROUP BY ALL
