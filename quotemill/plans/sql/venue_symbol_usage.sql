WITH named AS (
    SELECT venue, received_at,
        CASE WHEN venue = 'birch' AND (doc ->> '$.type') = 'ticker' THEN doc -> '$.product_id'
            WHEN venue = 'cedar' AND json_exists(doc, '$[1].c') THEN doc -> '$[3]' END AS name
    FROM frames
),
seen AS (
    SELECT venue, name ->> '$' AS venue_symbol, count(*) AS frames,
        min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM named
    WHERE json_type(name) = 'VARCHAR'
    GROUP BY ALL
)
SELECT venue, venue_symbol,
    coalesce(listed.symbol, replace(venue_symbol, if(venue = 'birch', '-', '/'), '')) AS symbol,
    listed.symbol IS NOT NULL AS mapped, frames, first_seen, last_seen
FROM seen
LEFT JOIN venue_symbols AS listed USING (venue, venue_symbol)
