WITH lists AS (
    SELECT poll_id, make_timestamp(epoch_us(polled_at)) AS event_time,
        json_extract(TRY_CAST(body AS JSON), '$[*]') AS items
    FROM market_polls
    WHERE http_status < 400
),
items AS (
    SELECT poll_id, event_time, unnest(items) AS item, unnest(range(len(items)))::INT AS item_no
    FROM lists
),
coins AS (
    SELECT poll_id, item_no, item ->> 'id' AS coin,
        replace(upper(item ->> 'symbol'), 'ẞ', 'SS') AS symbol,
        item ->> 'name' AS coin_name,
        TRY_CAST(item ->> 'current_price' AS DOUBLE) AS current_price,
        TRY_CAST(item ->> 'market_cap' AS DOUBLE) AS market_cap,
        TRY_CAST(item ->> 'price_change_percentage_24h' AS DOUBLE) AS price_change_24h,
        TRY_CAST(item ->> 'total_volume' AS DOUBLE) AS volume_24h,
        event_time
    FROM items
    QUALIFY bool_and(symbol IS NOT NULL AND list_has_all(json_keys(item),
        ['id', 'name', 'current_price', 'market_cap', 'price_change_percentage_24h',
            'total_volume'])
    ) OVER (PARTITION BY poll_id ORDER BY item_no)
)
SELECT poll_id, item_no, coin, symbol, coin_name,
    if(isfinite(current_price), current_price, NULL) AS current_price,
    if(isfinite(market_cap), market_cap, NULL) AS market_cap,
    if(isfinite(price_change_24h), price_change_24h, NULL) AS price_change_24h,
    if(isfinite(volume_24h), volume_24h, NULL) AS volume_24h,
    event_time, 'dune_api' AS source
FROM coins
