SELECT symbol, price AS current_price, counted_volume AS current_volume, event_time AS last_update
FROM quotes
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, tick_id DESC) = 1
