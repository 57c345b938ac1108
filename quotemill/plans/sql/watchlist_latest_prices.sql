WITH asked AS (
    SELECT request_id, symbol FROM requested_symbols
    UNION ALL
    SELECT request_id, symbol
    FROM requests, (SELECT DISTINCT symbol FROM usable)
    WHERE coalesce(array_to_string(entries, ''), '') = ''
),
answers AS (
    SELECT request_id, asked.symbol, row_limit,
        max({'event_time': event_time, 'tick_id': tick_id, 'price': price}) AS tick
    FROM asked
    JOIN requests USING (request_id)
    JOIN usable ON usable.symbol = asked.symbol AND arrived_at <= requested_at
    GROUP BY ALL
)
SELECT request_id, symbol, tick.tick_id, tick.price, tick.event_time
FROM answers
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY symbol) <= coalesce(row_limit, 100)
