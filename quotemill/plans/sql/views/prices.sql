-- Usable ticks as the serving store shows them: zero means not known.
SELECT tick_id, symbol, price, event_time,
    if(isfinite(volume), nullif(volume, 0), NULL) AS volume,
    if(isfinite(high), nullif(high, 0), NULL) AS high_24h,
    if(isfinite(low), nullif(low, 0), NULL) AS low_24h,
    if(isfinite(price_change), nullif(price_change, 0), NULL) AS change_24h,
    source
FROM usable
