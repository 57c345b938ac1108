SELECT * EXCLUDE (message_id)
FROM stored_prices
WHERE symbol <> ''
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, message_id DESC) = 1
