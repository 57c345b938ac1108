SELECT symbol, range_hours, time_bucket(to_minutes(period_minutes), event_time) AS point_time,
    last(price ORDER BY event_time, tick_id) AS point_price
FROM usable, last_tick, (VALUES (6, 1), (24, 5), (168, 15)) AS ranges (range_hours, period_minutes)
WHERE event_time >= as_of - to_hours(range_hours)
GROUP BY ALL
