SELECT symbol, (dense_rank() OVER (ORDER BY symbol))::INT AS list_rank,
    * EXCLUDE (tick_id, symbol)
FROM prices
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, tick_id DESC) = 1
