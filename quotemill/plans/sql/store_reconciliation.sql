WITH ordered AS (
    SELECT *, lag(price) OVER (
        PARTITION BY symbol, event_time, source, price > 0 ORDER BY tick_id) AS price_before
    FROM quotes
)
SELECT symbol, event_time::DATE AS event_date, count(*) AS appended,
    count(*) FILTER (price <= 0) AS refused,
    count(*) FILTER (price > 0 AND price_before IS NULL) AS keyed,
    count(*) FILTER (price > 0 AND price = price_before) AS resent,
    count(*) FILTER (price > 0 AND price <> price_before) AS corrected
FROM ordered
GROUP BY ALL
