-- Each window's positive prices as a list, in order.
SELECT symbol, window_seconds,
    time_bucket(to_seconds(window_seconds), event_time) AS bucket_start,
    list(price ORDER BY event_time, tick_id) FILTER (isfinite(price) AND price > 0) AS p,
    min(event_time) AS window_start, max(event_time) AS window_end
FROM all_ticks, unnest([20, 3600, 86400]) AS lengths (window_seconds)
WHERE symbol <> '' AND price IS NOT NULL
GROUP BY ALL
