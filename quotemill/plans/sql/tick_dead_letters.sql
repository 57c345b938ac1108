WITH checked AS (
    SELECT *, [k FOR k IN ['price', 'price_change', 'volume', 'high', 'low', 'timestamp']
        IF k IN unsound][1] AS first_unsound
    FROM messages
    WHERE carries = 'tick'
)
SELECT message_id,
    CASE WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN NOT is_object THEN 'not_object'
        WHEN NOT names_a_symbol THEN 'no_symbol'
        WHEN texts['price'] IS NULL THEN 'no_price'
        WHEN first_unsound IS NOT NULL THEN 'bad_number' END AS reason,
    if(reason = 'bad_number', first_unsound, NULL) AS bad_field,
    payload, copies AS deliveries
FROM checked
JOIN (SELECT message_id, count(*) AS copies FROM topic_messages GROUP BY ALL) USING (message_id)
WHERE reason IS NOT NULL
