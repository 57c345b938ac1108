WITH by_20_seconds AS (
    SELECT symbol, last(message_id ORDER BY event_ms, message_id) AS last_id,
        max(event_ms) AS last_ms,
        list(price ORDER BY event_ms DESC, message_id DESC) FILTER (price > 0) AS newest_first
    FROM parsed_ticks
    GROUP BY symbol, floor(event_ms / 20000)
),
by_30_seconds AS (
    SELECT symbol, last(message_id ORDER BY event_ms, message_id) AS last_id,
        max(event_ms) AS last_ms,
        last(volume ORDER BY event_ms, message_id) FILTER (volume > 0) AS last_volume,
        avg(volume) FILTER (volume > 0) AS mean_volume
    FROM parsed_ticks
    GROUP BY symbol, floor(event_ms / 30000)
)
SELECT 'technical-indicators' AS topic, 'INDICATOR' AS kind, last_id AS message_id, symbol,
    last_ms AS event_ms, list_avg(newest_first[1:14]) AS signal_value
FROM by_20_seconds
WHERE len(newest_first) > 0
UNION ALL
SELECT 'market-anomalies', 'VOLUME_SPIKE', last_id, symbol, last_ms, last_volume / mean_volume
FROM by_30_seconds
WHERE last_volume > 1.2 * mean_volume
UNION ALL
SELECT 'market-anomalies', 'VOLATILITY_SPIKE', message_id, symbol, event_ms, abs(price_change)
FROM parsed_ticks
WHERE abs(price_change) > 2.5
UNION ALL
SELECT 'market-anomalies', 'PRICE_MOVEMENT', message_id, symbol, event_ms, price_change
FROM parsed_ticks
WHERE abs(price_change) > 1.5
