WITH series AS (
    SELECT symbol, date_trunc('hour', event_time) AS hour_start,
        list({'n': 1, 'fast': price, 'slow': price, 'signal': 0::DOUBLE}
            ORDER BY event_time, tick_id) AS steps
    FROM usable
    GROUP BY ALL
),
folded AS (
    SELECT symbol, hour_start,
        list_reduce(flatten(list(steps) OVER (PARTITION BY symbol ORDER BY hour_start)),
            lambda so_far, x: {
                'n': so_far.n + 1,
                'fast': (11 * so_far.fast + 2 * x.fast) / 13,
                'slow': (25 * so_far.slow + 2 * x.slow) / 27,
                'signal': 0.8 * so_far.signal + 0.2 * if(so_far.n < 25, 0,
                    (11 * so_far.fast + 2 * x.fast) / 13 - (25 * so_far.slow + 2 * x.slow) / 27)
            }) AS state
    FROM series
)
SELECT symbol, hour_start, state.n::BIGINT AS prices_seen, state.fast AS ema_12,
    state.slow AS ema_26, if(state.n < 26, 0, state.fast - state.slow) AS macd_line,
    state.signal AS macd_signal
FROM folded
