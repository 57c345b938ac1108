WITH hours AS (
    SELECT symbol, date_trunc('hour', event_time) AS hour_start, avg(size) AS volatility
    FROM changes
    GROUP BY ALL
),
fits AS (
    SELECT x.symbol, count(*) AS examples, max(x.volatility) - min(x.volatility) < 1e-9 AS flat,
        if(flat, avg(y.volatility), regr_intercept(y.volatility, x.volatility)) AS intercept,
        if(flat, 0, regr_slope(y.volatility, x.volatility)) AS slope
    FROM hours AS x
    JOIN hours AS y ON y.symbol = x.symbol AND y.hour_start = x.hour_start + INTERVAL 1 HOUR
    GROUP BY x.symbol
    HAVING count(*) >= 10
)
SELECT symbol, examples, intercept, slope, hour_start + INTERVAL 1 HOUR AS forecast_hour,
    intercept + slope * volatility AS forecast
FROM fits
JOIN hours USING (symbol)
QUALIFY hour_start = max(hour_start) OVER (PARTITION BY symbol)
