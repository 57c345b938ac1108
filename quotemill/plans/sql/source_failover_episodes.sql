WITH active AS (
    SELECT symbol, date_trunc('minute', event_time) AS minute_start,
        first(source ORDER BY priority, source) AS source
    FROM usable
    JOIN feed_sources USING (source)
    WHERE enabled
    GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY minute_start)
        - row_number() OVER (PARTITION BY symbol, source ORDER BY minute_start) AS run
    FROM active
)
SELECT symbol, min(minute_start) AS first_minute, max(minute_start) AS last_minute, source,
    lag(source) OVER (PARTITION BY symbol ORDER BY min(minute_start)) AS previous_source,
    count(*) AS minutes
FROM runs
GROUP BY symbol, source, run
