-- Candles of every allowed period, each straight from the quotes.
SELECT symbol, period_minutes,
    time_bucket(to_minutes(period_minutes), event_time) AS period_start,
    first(price ORDER BY event_time, tick_id) AS open_price,
    last(price ORDER BY event_time, tick_id) AS close_price,
    max(price) AS high_price, min(price) AS low_price, avg(price) AS avg_price,
    sum(counted_volume) AS volume,
    if(min(price) = max(price), 0, stddev_pop(price)) AS volatility,
    count(*) AS quote_count
FROM quotes, unnest([1, 5, 15, 30, 60, 240, 1440]) AS periods (period_minutes)
GROUP BY ALL
