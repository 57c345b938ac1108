SELECT venue, received_at::DATE AS received_date,
    CASE WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN doc IS NULL THEN 'broken'
        WHEN venue = 'alder' AND json_exists(doc, '$.s') AND json_exists(doc, '$.c')
            OR venue = 'birch' AND (doc ->> '$.type') = 'ticker'
            OR venue = 'cedar' AND json_array_length(doc) >= 4 AND json_exists(doc, '$[1].c')
            THEN 'ticker'
        ELSE 'other' END AS outcome,
    count(*) AS frames, max(received_at) AS last_received
FROM frames
GROUP BY ALL
