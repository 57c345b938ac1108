SELECT * EXCLUDE (message_id) FROM stored_prices
