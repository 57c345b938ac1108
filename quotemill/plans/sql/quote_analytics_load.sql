SELECT 'tick' AS origin, tick_id AS origin_id, symbol, event_time, 1 AS period_minutes,
    price AS open_price, price AS close_price, if(isfinite(high), high, price) AS high_price,
    if(isfinite(low), low, price) AS low_price, price AS avg_price, counted_volume AS volume,
    quote_volatility AS volatility
FROM quotes
UNION ALL
SELECT 'snapshot', snapshot_id, symbol, event_time, 1,
    current_price, current_price, current_price, current_price, current_price,
    if(isfinite(volume_24h), volume_24h, 0),
    if(isfinite(price_change_24h), abs(price_change_24h), 0)
FROM snapshots
WHERE isfinite(current_price)
