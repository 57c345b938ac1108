SELECT symbol, coarse AS period_minutes,
    time_bucket(to_minutes(coarse), fine.period_start) AS period_start,
    first(open_price ORDER BY fine.period_start) AS open_price,
    last(close_price ORDER BY fine.period_start) AS close_price,
    max(high_price) AS high_price, min(low_price) AS low_price, avg(avg_price) AS avg_price,
    sum(volume) AS total_volume, count(*)::INT AS candles
FROM tick_candles AS fine, unnest([15, 30, 240]) AS periods (coarse)
WHERE fine.period_minutes = 5
GROUP BY ALL
