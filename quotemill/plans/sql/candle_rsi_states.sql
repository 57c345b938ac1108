WITH steps AS (
    SELECT *, close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY period_start)
        AS step
    FROM fine_closes
),
sums AS (
    SELECT *, count(step) OVER recent AS n, sum(greatest(step, 0)) OVER recent AS gains,
        sum(greatest(-step, 0)) OVER recent AS losses
    FROM steps
    WINDOW recent AS (PARTITION BY symbol ORDER BY period_start ROWS 13 PRECEDING)
)
SELECT symbol, period_start, close_price,
    CASE WHEN n < 14 THEN 50 WHEN losses = 0 THEN 100 ELSE 100 * gains / (gains + losses) END
        AS rsi,
    CASE WHEN round(rsi, 4) > 70 THEN 'Overbought' WHEN round(rsi, 4) < 30 THEN 'Oversold'
        ELSE 'Normal' END AS rsi_state
FROM sums
