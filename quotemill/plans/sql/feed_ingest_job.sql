WITH tickers (frame_id, venue, name, price, price_change, volume, high, low, event_ms) AS (
    SELECT frame_id, venue, doc -> 's', doc ->> 'c', doc ->> 'P', doc ->> 'v', doc ->> 'h',
        doc ->> 'l', TRY_CAST(floor(TRY_CAST(doc ->> 'E' AS DOUBLE)) AS BIGINT)
    FROM frames
    WHERE venue = 'alder'
    UNION ALL
    SELECT frame_id, venue, doc -> 'product_id', doc ->> 'price', '0',
        if(json_exists(doc, '$.volume_24h'), doc ->> 'volume_24h', '0'),
        if(json_exists(doc, '$.high_24h'), doc ->> 'high_24h', doc ->> 'price'),
        if(json_exists(doc, '$.low_24h'), doc ->> 'low_24h', doc ->> 'price'),
        epoch_us(TRY_CAST(
            (doc ->> 'time') || if(regexp_matches(doc ->> 'time', 'T.*[Z+-]'), '', 'Z')
            AS TIMESTAMPTZ)) // 1000
    FROM frames
    WHERE venue = 'birch' AND (doc ->> 'type') = 'ticker'
    UNION ALL
    SELECT frame_id, venue, doc -> '$[3]', doc ->> '$[1].c[0]', '0',
        if(json_exists(doc, '$[1].v'), doc ->> '$[1].v[1]', '0'),
        if(json_exists(doc, '$[1].h'), doc ->> '$[1].h[1]', '0'),
        if(json_exists(doc, '$[1].l'), doc ->> '$[1].l[1]', '0'),
        epoch_us(received_at) // 1000
    FROM frames
    WHERE venue = 'cedar'
),
typed AS (
    SELECT frame_id, venue, name ->> '$' AS venue_symbol, event_ms,
        TRY_CAST(COLUMNS(['price', 'price_change', 'volume', 'high', 'low']) AS DOUBLE)
    FROM tickers
    WHERE json_type(name) = 'VARCHAR' AND event_ms IS NOT NULL
)
SELECT frame_id,
    if(venue = 'alder', venue_symbol,
        coalesce(symbol, replace(venue_symbol, if(venue = 'birch', '-', '/'), ''))) AS symbol,
    price, price_change, volume, high, low, event_ms, venue || '_websocket' AS source
FROM typed
LEFT JOIN venue_symbols USING (venue, venue_symbol)
WHERE isfinite(COLUMNS(['price', 'price_change', 'volume', 'high', 'low']))
    AND venue || '_websocket' IN (SELECT source FROM feed_sources WHERE enabled)
