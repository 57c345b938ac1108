WITH windows AS (
    SELECT symbol, time_bucket(INTERVAL 30 SECOND, event_time) AS bucket_start,
        list(volume ORDER BY event_time, tick_id) FILTER (isfinite(volume) AND volume > 0) AS v,
        max(event_time) AS last_time
    FROM all_ticks
    WHERE symbol <> '' AND price IS NOT NULL
    GROUP BY ALL
)
SELECT symbol, bucket_start, 'VOLUME_SPIKE' AS alert_type, v[-1] AS volume,
    list_avg(v) AS mean_volume, volume / mean_volume AS volume_ratio, last_time AS event_time
FROM windows
WHERE volume > 1.2 * mean_volume
