SELECT message_id, texts['symbol'] AS symbol,
    coalesce(
        CASE WHEN texts['processed_at'] IS NOT NULL AND clocks['processed_at'] IS DISTINCT FROM 0
                THEN repaired['processed_at']
            WHEN clocks['timestamp'] <> 0 THEN repaired['timestamp'] END,
        arrived_at) AS event_time,
    numbers['sma'] AS sma_20, numbers['ema'] AS ema_12, numbers['rsi'] AS rsi,
    numbers['macd'] AS macd_line, numbers['macd_signal'] AS macd_signal,
    numbers['bollinger_upper'] AS bollinger_upper, numbers['bollinger_lower'] AS bollinger_lower
FROM messages
WHERE carries = 'indicator' AND symbol <> ''
    AND NOT list_has_any(garbled,
        ['sma', 'ema', 'rsi', 'macd', 'macd_signal', 'bollinger_upper', 'bollinger_lower'])
