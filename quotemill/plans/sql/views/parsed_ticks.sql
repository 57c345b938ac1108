-- The tick messages that the signal processor accepts.
SELECT message_id, texts['symbol'] AS symbol, numbers['price'] AS price,
    coalesce(numbers['price_change'], 0) AS price_change,
    coalesce(numbers['volume'], 0) AS volume,
    coalesce(numbers['high'], price) AS high, coalesce(numbers['low'], price) AS low,
    coalesce(nullif(trunc(numbers['timestamp'])::BIGINT, 0), epoch_us(arrived_at) // 1000)
        AS event_ms,
    coalesce(texts['source'], 'unknown') AS source
FROM messages
WHERE carries = 'tick' AND names_a_symbol AND numbers['price'] IS NOT NULL
    AND NOT list_has_any(unsound, ['price_change', 'volume', 'high', 'low', 'timestamp'])
