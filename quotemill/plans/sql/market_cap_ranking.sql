WITH caps AS (
    SELECT event_time::DATE AS event_date, symbol,
        last(market_cap ORDER BY event_time, snapshot_id) AS market_cap
    FROM snapshots
    WHERE isfinite(market_cap) AND market_cap > 0
    GROUP BY ALL
),
ranked AS (
    SELECT event_date,
        (row_number() OVER (PARTITION BY event_date ORDER BY market_cap DESC, symbol))::INT
            AS cap_rank,
        symbol, market_cap, market_cap / sum(market_cap) OVER (PARTITION BY event_date) AS cap_share
    FROM caps
)
SELECT today.*, yesterday.cap_rank AS previous_rank
FROM ranked AS today
LEFT JOIN ranked AS yesterday
    ON yesterday.symbol = today.symbol AND yesterday.event_date = today.event_date - 1
WHERE today.cap_rank <= 10
