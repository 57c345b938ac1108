WITH keyed AS (
    SELECT * FROM prices
    WHERE event_time >= (SELECT as_of FROM last_tick) - INTERVAL 24 HOUR
    QUALIFY tick_id = max(tick_id) OVER (PARTITION BY symbol, event_time, source)
)
SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, tick_id DESC))::INT
        AS list_rank,
    * EXCLUDE (tick_id, symbol)
FROM keyed
QUALIFY list_rank <= 1000
