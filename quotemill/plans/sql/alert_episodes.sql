WITH marked AS (
    SELECT symbol, coalesce(alert_type, 'UNKNOWN') AS kind, event_time, price_change,
        event_time >= lag(event_time) OVER (PARTITION BY symbol, kind ORDER BY event_time)
            + INTERVAL 60 SECOND AS starts
    FROM alerts
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol, kind ORDER BY event_time)
        AS episode
    FROM marked
)
SELECT symbol, kind AS alert_type, min(event_time) AS first_time, max(event_time) AS last_time,
    count(*) AS alerts, max(abs(price_change)) FILTER (isfinite(price_change)) AS peak_change
FROM numbered
GROUP BY symbol, kind, episode
