WITH asked AS (
    SELECT DISTINCT request_id, unnest(coalesce(entries, ['LUZEQUSDT', 'TEMOJUSDT'])) AS symbol,
        date_trunc('hour', requested_at) AS range_end, coalesce(lookback_hours, 24) AS lookback
    FROM requests
    WHERE coalesce(len(entries), 2) <= 20
)
SELECT request_id, symbol, avg(quote_volatility) AS avg_volatility,
    max(quote_volatility) AS max_volatility, min(quote_volatility) AS min_volatility,
    if(max_volatility = min_volatility, 0, stddev_pop(quote_volatility)) AS volatility_stddev,
    count(*) AS data_points
FROM asked
JOIN quotes USING (symbol)
WHERE date_diff('hour', event_time, range_end) BETWEEN 1 AND lookback
GROUP BY request_id, symbol
