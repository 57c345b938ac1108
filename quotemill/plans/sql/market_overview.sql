SELECT count(DISTINCT symbol) AS total_symbols,
    if(avg(low_price) > 0, 100 * avg(high_price - low_price) / avg(low_price), 0)
        AS avg_daily_range,
    coalesce(sum(volume), 0) AS total_volume_24h
FROM tick_candles, last_tick
WHERE period_minutes = 1440 AND period_start >= as_of - INTERVAL 24 HOUR
