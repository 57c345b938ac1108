SELECT origin, origin_id, symbol, trend_direction, strength, confidence, 1 AS duration_hours,
    start_time, start_time + INTERVAL 1 HOUR AS end_time, volume, market_cap
FROM trends
