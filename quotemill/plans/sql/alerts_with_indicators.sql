WITH sound AS (
    SELECT * FROM readings
    WHERE symbol <> '' AND rsi BETWEEN 0 AND 100
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY symbol, processed_at)
)
SELECT alert_id, fired.symbol, alert_type, reading_id,
    (epoch_us(event_time) - epoch_us(processed_at)) // 1000 AS age_ms, rsi,
    CASE WHEN rsi > 70 THEN 'Overbought' WHEN rsi >= 30 THEN 'Normal'
        WHEN rsi > 0 THEN 'Oversold' END AS rsi_state,
    CASE WHEN isfinite(macd) AND macd <> 0 THEN if(macd > 0, 'Bullish', 'Bearish') END AS macd_state
FROM all_alerts AS fired
ASOF LEFT JOIN sound ON fired.symbol = sound.symbol AND fired.event_time >= sound.processed_at
