WITH arrivals AS (
    SELECT source, event_time, max(event_time) OVER earlier AS newest_before
    FROM all_ticks
    WINDOW earlier AS (
        PARTITION BY partition_no ORDER BY tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT source, window_seconds, delay_ms, count(*) AS tick_count,
    count(*) FILTER (newest_before >= time_bucket(to_seconds(window_seconds), event_time)
        + to_seconds(window_seconds) + to_milliseconds(delay_ms)) AS lost_ticks,
    lost_ticks / tick_count AS lost_share
FROM arrivals, unnest([20, 30]) AS lengths (window_seconds),
    unnest([500, 2000, 10000, 60000, 3600000]) AS delays (delay_ms)
GROUP BY source, window_seconds, delay_ms
