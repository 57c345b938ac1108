WITH hours AS (
    SELECT hour_start, hour_start + INTERVAL 1 HOUR AS hour_end, count(*) AS active_symbols
    FROM hourly_closes
    GROUP BY ALL
),
debuts AS (SELECT min(event_time) AS debut FROM usable GROUP BY symbol)
SELECT hour_start,
    (SELECT count(*) FROM debuts WHERE debut < hour_end) AS total_symbols,
    active_symbols,
    (SELECT count(*) FROM debuts WHERE debut >= hour_start AND debut < hour_end) AS new_symbols,
    (SELECT count(*) FROM alerts
        WHERE event_time >= hour_end - INTERVAL 24 HOUR AND event_time < hour_end) AS anomalies_24h
FROM hours
