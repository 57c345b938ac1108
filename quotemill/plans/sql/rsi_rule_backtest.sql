WITH labelled AS (
    SELECT symbol, period_start, rsi_state, lead(period_start) OVER by_period AS fill_period,
        lead(close_price) OVER by_period AS fill_price
    FROM candle_rsi_states
    WINDOW by_period AS (PARTITION BY symbol ORDER BY period_start)
),
fills AS (
    SELECT *
    FROM labelled
    WHERE rsi_state <> 'Normal' AND fill_price IS NOT NULL
    QUALIFY rsi_state
        <> lag(rsi_state, 1, 'Overbought') OVER (PARTITION BY symbol ORDER BY period_start)
),
paired AS (
    SELECT *, lead(fill_period) OVER by_period AS sold_at,
        lead(fill_price) OVER by_period AS sold_for
    FROM fills
    WINDOW by_period AS (PARTITION BY symbol ORDER BY period_start)
),
last_closes AS (
    SELECT symbol, max(period_start) AS last_period,
        arg_max(close_price, period_start) AS last_price
    FROM fine_closes
    GROUP BY symbol
)
SELECT symbol, (row_number() OVER by_period)::INTEGER AS trade_no, fill_period AS entry_period,
    fill_price AS entry_price, coalesce(sold_at, last_period) AS exit_period,
    coalesce(sold_for, last_price) AS exit_price, sold_at IS NULL AS still_open,
    100 * (exit_price - entry_price) / entry_price AS return_pct,
    product(exit_price / entry_price) OVER by_period AS equity
FROM paired
JOIN last_closes USING (symbol)
WHERE rsi_state = 'Oversold'
WINDOW by_period AS (PARTITION BY symbol ORDER BY period_start)
