SELECT *, (count(*) OVER recent)::INT AS closes_used, avg(close_price) OVER recent AS sma,
    sma + 2 * stddev_pop(close_price) OVER recent AS bollinger_upper,
    sma - 2 * stddev_pop(close_price) OVER recent AS bollinger_lower,
    CASE WHEN close_price - bollinger_upper > 1e-9 * sma THEN 'above'
        WHEN bollinger_lower - close_price > 1e-9 * sma THEN 'below' ELSE 'inside' END AS band_state
FROM fine_closes
WINDOW recent AS (PARTITION BY symbol ORDER BY period_start ROWS 13 PRECEDING)
