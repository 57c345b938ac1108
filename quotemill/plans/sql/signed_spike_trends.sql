SELECT tick_id, symbol, if(price_change > 0, 'bullish', 'bearish') AS trend_direction,
    least(quote_volatility / 10, 1) AS strength, 0.7::DOUBLE AS confidence, 1 AS duration_hours,
    event_time AS start_time, event_time + INTERVAL 1 HOUR AS end_time
FROM quotes
WHERE quote_volatility > 2.5
