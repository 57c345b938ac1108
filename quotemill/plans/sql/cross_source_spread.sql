WITH last_prices AS (
    SELECT symbol, date_trunc('minute', event_time) AS minute_start, source,
        last(price ORDER BY event_time, tick_id) AS price
    FROM usable
    GROUP BY ALL
)
SELECT symbol, minute_start, count(*)::INT AS sources,
    first(source ORDER BY price, source) AS low_source, min(price) AS low_price,
    first(source ORDER BY price DESC, source) AS high_source, max(price) AS high_price,
    100 * (max(price) - min(price)) / min(price) AS spread_pct
FROM last_prices
GROUP BY ALL
HAVING count(*) >= 2
