-- Ticks with a symbol and a finite price of any sign.
SELECT *,
    if(isfinite(volume), volume, 0) AS counted_volume,
    if(isfinite(price_change), abs(price_change), 0) AS quote_volatility
FROM all_ticks
WHERE symbol <> '' AND isfinite(price)
