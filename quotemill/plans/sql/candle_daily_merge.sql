SELECT tick_candles.* EXCLUDE (period_minutes), loads, last_load
FROM tick_candles
JOIN (
    SELECT symbol, date_trunc('hour', event_time) AS period_start,
        count(DISTINCT arrived_at::DATE)::INT AS loads, max(arrived_at::DATE) AS last_load
    FROM quotes
    GROUP BY ALL
) USING (symbol, period_start)
WHERE period_minutes = 60
