-- The indicators of each window, folded over its list of prices.
SELECT symbol, window_seconds, bucket_start,
    list_avg(recent) AS sma,
    list_reduce(p, lambda ema, x: ema + (x - ema) * 2 / (len(recent) + 1)) AS ema,
    CASE WHEN len(p) < 15 THEN 50 WHEN losses = 0 THEN 100
        ELSE 100 * gains / (gains + losses) END AS rsi,
    if(len(p) < 26, 0, list_reduce(p, lambda ema, x: ema + (x - ema) * 2 / 13)
        - list_reduce(p, lambda ema, x: ema + (x - ema) * 2 / 27)) AS macd,
    sma + 2 * list_stddev_pop(recent) AS bollinger_upper,
    sma - 2 * list_stddev_pop(recent) AS bollinger_lower,
    p[-1] AS current_price, len(p) AS price_count, window_start, window_end
FROM (
    SELECT *, p[-least(14, len(p)):] AS recent,
        list_sum([greatest(p[i + 1] - p[i], 0) FOR i IN range(1, 15)]) AS gains,
        list_sum([greatest(p[i] - p[i + 1], 0) FOR i IN range(1, 15)]) AS losses
    FROM price_windows
    WHERE len(p) > 0)
