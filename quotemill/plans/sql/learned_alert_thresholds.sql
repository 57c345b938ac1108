WITH split AS (
    SELECT symbol, size, event_time < as_of - INTERVAL 24 HOUR AS trains
    FROM changes, last_tick
    WHERE size > 0
),
learned AS (
    SELECT symbol, median(size) + 4.4478 * mad(size) AS own_threshold
    FROM split
    WHERE trains
    GROUP BY symbol
    HAVING count(*) >= 20
)
SELECT symbol, count(*) FILTER (trains) AS train_ticks, count(*) FILTER (NOT trains) AS test_ticks,
    coalesce(own_threshold, 2.5) AS threshold,
    count(*) FILTER (NOT trains AND size > coalesce(own_threshold, 2.5)) AS learned_alerts,
    count(*) FILTER (NOT trains AND size > 2.5) AS fixed_alerts
FROM split
LEFT JOIN learned USING (symbol)
GROUP BY symbol, own_threshold
