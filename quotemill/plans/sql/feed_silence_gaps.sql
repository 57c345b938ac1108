WITH arrivals AS (
    SELECT source, arrived_at AS silent_from,
        lead(arrived_at) OVER (PARTITION BY source ORDER BY arrived_at) AS next_arrival
    FROM (SELECT DISTINCT source, arrived_at FROM all_ticks)
)
SELECT source, silent_from, coalesce(next_arrival, as_of) AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1000 AS gap_ms,
    next_arrival IS NULL AS ongoing
FROM arrivals, last_tick
WHERE silent_until > silent_from + INTERVAL 30 SECOND
