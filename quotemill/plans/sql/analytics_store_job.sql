WITH needs (carries, target_table, sound) AS (
    VALUES ('tick', 'prices_raw', ['volume']),
        ('tick', 'price_analytics', ['volume', 'high', 'low', 'price_change']),
        ('market', 'prices_raw', ['volume_24h']),
        ('market', 'price_analytics', ['volume_24h', 'price_change_24h']),
        ('market', 'market_trends', ['volume_24h', 'price_change_24h', 'market_cap']),
        ('alert', 'anomaly_history', ['confidence']),
        ('alert', 'market_trends', ['confidence', 'price_change']),
        ('indicator', 'indicator_history', [])
)
SELECT topic, target_table,
    if(carries = 'market', replace(upper(texts['symbol']), 'ẞ', 'SS'), texts['symbol']) AS symbol,
    count(*) AS row_count
FROM messages
JOIN needs USING (carries)
WHERE texts['symbol'] <> '' AND NOT list_has_any(unsound, sound)
    AND CASE carries
        WHEN 'tick' THEN numbers['price'] IS NOT NULL
        WHEN 'market' THEN numbers['current_price'] IS NOT NULL AND clocks['timestamp'] IS NOT NULL
        WHEN 'indicator' THEN NOT list_has_any(garbled,
            ['sma', 'ema', 'rsi', 'macd', 'macd_signal', 'bollinger_upper', 'bollinger_lower'])
        ELSE true END
GROUP BY ALL
