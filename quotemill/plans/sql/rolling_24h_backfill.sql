WITH spans AS (
    SELECT *, max(price) OVER span AS high_24h, min(price) OVER span AS low_24h,
        event_time - INTERVAL 24 HOUR AS span_start
    FROM usable
    WINDOW span AS (PARTITION BY symbol ORDER BY event_time RANGE INTERVAL 24 HOUR PRECEDING)
),
instants AS (
    SELECT symbol, event_time AS span_start, last(price ORDER BY tick_id) AS base_price
    FROM usable
    GROUP BY ALL
)
SELECT tick_id, symbol, source, event_time, price, high_24h, low_24h, base_price,
    100 * (price - base_price) / base_price AS change_24h,
    CASE WHEN isfinite(price_change) AND price_change <> 0 THEN NULL
        WHEN round(abs(change_24h), 4) > 2.5 THEN 'VOLATILITY_SPIKE'
        WHEN round(abs(change_24h), 4) > 1.5 THEN 'PRICE_MOVEMENT' END AS missed_alert
FROM spans
ASOF LEFT JOIN instants USING (symbol, span_start)
