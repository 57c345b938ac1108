WITH keyed AS (
    SELECT *, if(carries = 'indicator' AND texts['processed_at'] IS NOT NULL
        AND clocks['processed_at'] IS DISTINCT FROM 0, 'processed_at', 'timestamp') AS k
    FROM messages
    WHERE is_object
),
audited AS (
    SELECT topic,
        CASE WHEN texts[k] IS NULL OR clocks[k] = 0 THEN 'missing'
            WHEN clocks[k] IS NULL THEN 'not_number'
            WHEN repaired[k] IS NULL THEN 'out_of_range'
            WHEN clocks[k] > 1e12 THEN 'milliseconds' ELSE 'seconds' END AS reading,
        if(reading IN ('milliseconds', 'seconds'), repaired[k], arrived_at) AS event_time
    FROM keyed
)
SELECT topic, reading, count(*) AS messages, min(event_time) AS earliest, max(event_time) AS latest
FROM audited
GROUP BY ALL
