WITH recent AS (SELECT * FROM prices, last_tick WHERE event_time >= as_of - INTERVAL 1 HOUR),
latest AS (
    SELECT symbol, last(change_24h ORDER BY event_time, change_24h) AS change
    FROM recent
    WHERE change_24h IS NOT NULL
    GROUP BY ALL
)
SELECT as_of,
    (SELECT count(DISTINCT symbol) FROM prices) AS total_symbols,
    (SELECT count(DISTINCT symbol) FROM recent) AS active_symbols_1h,
    (SELECT count(*) FROM alerts WHERE event_time >= as_of - INTERVAL 24 HOUR) AS anomalies_24h,
    (SELECT coalesce(list(symbol ORDER BY change DESC, symbol)[1:5], []) FROM latest) AS top_gainers
FROM last_tick
