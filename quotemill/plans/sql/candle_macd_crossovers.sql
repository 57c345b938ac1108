WITH series AS (
    SELECT *, list(close_price) OVER (PARTITION BY symbol ORDER BY period_start) AS so_far
    FROM fine_closes
),
states AS (
    SELECT symbol, period_start, len(so_far) AS close_no, close_price,
        list_reduce(so_far, lambda ema, x: ema + (x - ema) * 2 / 13)
            - list_reduce(so_far, lambda ema, x: ema + (x - ema) * 2 / 27) AS macd
    FROM series
    WHERE len(so_far) >= 26
)
SELECT *, if(macd > 1e-12 * close_price, 'Bullish', 'Bearish') AS macd_state
FROM states
QUALIFY macd_state <> lag(macd_state) OVER (PARTITION BY symbol ORDER BY close_no)
