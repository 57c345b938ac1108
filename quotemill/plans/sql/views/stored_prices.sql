-- The serving store's price table.
SELECT coalesce(texts['symbol'], '') AS symbol,
    if('timestamp' IN present, strict_times['timestamp'], epoch_ms(0)) AS event_time,
    coalesce(texts['source'], if(carries = 'tick', 'unknown', 'dune_api')) AS source,
    TRY_CAST(written[1] AS DECIMAL(20, 8)) AS price,
    TRY_CAST(written[2] AS DECIMAL(20, 8)) AS volume,
    TRY_CAST(written[3] AS DECIMAL(20, 8)) AS high_24h,
    TRY_CAST(written[4] AS DECIMAL(20, 8)) AS low_24h,
    TRY_CAST(written[5] AS DECIMAL(10, 4)) AS change_24h,
    message_id
FROM (
    SELECT *,
        if(carries = 'tick', ['price', 'volume', 'high', 'low', 'price_change'],
            ['current_price', 'volume_24h', 'current_price', 'current_price', 'price_change_24h']
        ) AS figures,
        [if(numbers[k] <> 0, texts[k], NULL) FOR k IN figures] AS written
    FROM messages
    WHERE carries IN ('tick', 'market') AND is_object)
WHERE NOT list_has_any(garbled, figures)
    AND len([k FOR k IN figures IF abs(numbers[k]) >= if(k LIKE '%change%', 1e6, 1e12)]) = 0
    AND (texts['symbol'] IS NOT NULL OR 'symbol' NOT IN present)
    AND length(symbol) <= 20 AND length(source) <= 50 AND event_time IS NOT NULL
    AND price > 0 AND coalesce(numbers[figures[2]], 0) >= 0
QUALIFY row_number() OVER (PARTITION BY symbol, event_time, source ORDER BY message_id DESC) = 1
