WITH loaded AS (
    SELECT message_id, texts['symbol'] AS symbol, numbers['price'] AS price,
        coalesce(numbers['volume'], 0) AS volume,
        coalesce(if(clocks['timestamp'] <> 0, repaired['timestamp'], NULL), arrived_at)
            AS event_time,
        coalesce(texts['source'], 'unknown') AS source
    FROM messages
    WHERE carries = 'tick' AND 'volume' NOT IN unsound
    UNION ALL
    SELECT message_id, replace(upper(texts['symbol']), 'ẞ', 'SS'), numbers['current_price'],
        coalesce(numbers['volume_24h'], 0), coalesce(repaired['timestamp'], arrived_at),
        coalesce(texts['source'], 'dune_api')
    FROM messages
    WHERE carries = 'market' AND 'volume_24h' NOT IN unsound AND clocks['timestamp'] IS NOT NULL
)
SELECT *, (year(event_time) * 100 + month(event_time))::INT AS yyyymm
FROM loaded
WHERE symbol <> '' AND price IS NOT NULL
