SELECT symbol, period_start,
    (row_number() OVER (PARTITION BY symbol ORDER BY period_start DESC))::INT AS list_rank,
    period_minutes, open_price, close_price, high_price, low_price, avg_price,
    volume AS total_volume, close_price - open_price AS price_change,
    100 * price_change / nullif(open_price, 0) AS price_change_pct
FROM tick_candles, last_tick
WHERE period_minutes = 60 AND period_start >= as_of - INTERVAL 24 HOUR
QUALIFY list_rank <= 1000
