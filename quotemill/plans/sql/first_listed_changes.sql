WITH latest AS (
    SELECT symbol, price, change_24h
    FROM prices, last_tick
    WHERE event_time >= as_of - INTERVAL 1 HOUR AND change_24h IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY event_time DESC, change_24h DESC, tick_id DESC) = 1
)
SELECT (row_number() OVER (ORDER BY symbol))::INT AS list_rank, *
FROM latest
QUALIFY list_rank <= 5
