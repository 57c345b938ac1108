SELECT symbol, processed_at,
    if(isfinite(sma), nullif(sma, 0), NULL) AS sma,
    if(isfinite(ema), nullif(ema, 0), NULL) AS ema,
    nullif(rsi, 0) AS rsi,
    if(isfinite(macd), nullif(macd, 0), NULL) AS macd,
    if(isfinite(bollinger_upper), nullif(bollinger_upper, 0), NULL) AS bollinger_upper,
    if(isfinite(bollinger_lower), nullif(bollinger_lower, 0), NULL) AS bollinger_lower
FROM readings
WHERE symbol <> '' AND coalesce(readings.rsi, 0) BETWEEN 0 AND 100
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY processed_at DESC, reading_id DESC) = 1
