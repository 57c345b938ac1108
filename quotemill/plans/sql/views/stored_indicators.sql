-- The serving store's indicator table.
SELECT coalesce(texts['symbol'], '') AS symbol,
    if('processed_at' IN present, strict_times['processed_at'], arrived_at) AS event_time,
    TRY_CAST(written[1] AS DECIMAL(20, 8)) AS sma,
    TRY_CAST(written[2] AS DECIMAL(20, 8)) AS ema,
    TRY_CAST(written[3] AS DECIMAL(10, 4)) AS rsi,
    TRY_CAST(written[4] AS DECIMAL(20, 8)) AS macd,
    TRY_CAST(written[5] AS DECIMAL(20, 8)) AS bollinger_upper,
    TRY_CAST(written[6] AS DECIMAL(20, 8)) AS bollinger_lower
FROM (
    SELECT *, ['sma', 'ema', 'rsi', 'macd', 'bollinger_upper', 'bollinger_lower'] AS figures,
        [if(numbers[k] <> 0, texts[k], NULL) FOR k IN figures] AS written
    FROM messages
    WHERE carries = 'indicator' AND is_object)
WHERE NOT list_has_any(garbled, figures)
    AND len([k FOR k IN figures IF abs(numbers[k]) >= 1e12]) = 0
    AND (texts['symbol'] IS NOT NULL OR 'symbol' NOT IN present)
    AND length(symbol) <= 20 AND event_time IS NOT NULL
    AND coalesce(numbers['rsi'], 0) BETWEEN 0 AND 100
QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY message_id DESC) = 1
