WITH checked AS (
    SELECT tick_id, symbol,
        symbol IS NULL AS symbol_null,
        length(symbol) > 20 AS symbol_length,
        length(source) > 50 AS source_length,
        price IS NULL AS price_null,
        isfinite(price) AND price < 5e-9 AS price_not_positive,
        isfinite(volume) AND volume < 0 AS volume_negative,
        len([x FOR x IN [price, volume, high, low, price_change] IF NOT isfinite(x)]) > 0
            AS not_finite,
        len([x FOR x IN [price, volume, high, low] IF isfinite(x) AND abs(x) >= 1e12]) > 0
            OR isfinite(price_change) AND TRY_CAST(price_change::VARCHAR AS DECIMAL(10, 4)) IS NULL
            AS overflow,
        symbol IS NOT NULL AND tick_id > min(tick_id) OVER (PARTITION BY symbol, event_time, source)
            AS duplicate_key
    FROM ticks
)
SELECT tick_id, rule_name, symbol
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (tick_id, symbol)) INTO NAME rule_name VALUE broken)
WHERE broken
