SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY processed_at DESC, reading_id DESC))::INT
        AS list_rank,
    processed_at, if(isfinite(sma), sma, NULL) AS sma_20, if(isfinite(ema), ema, NULL) AS ema_12,
    if(isfinite(rsi), rsi, NULL) AS rsi, if(isfinite(macd), macd, NULL) AS macd_line,
    NULL::DOUBLE AS macd_signal,
    if(isfinite(bollinger_upper), bollinger_upper, NULL) AS bollinger_upper,
    if(isfinite(bollinger_lower), bollinger_lower, NULL) AS bollinger_lower
FROM readings
WHERE symbol <> '' AND processed_at >= (SELECT max(arrived_at) FROM readings) - INTERVAL 24 HOUR
QUALIFY list_rank <= 100
