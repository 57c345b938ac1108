-- `repaired` maps a key to the time that it gives in seconds or milliseconds, if any.
SELECT *,
    [k FOR k IN present IF numbers[k] IS NULL] AS unsound,
    [k FOR k IN present IF numbers[k] IS NULL AND texts[k] IS NOT NULL] AS garbled,
    map(present, [
        CASE WHEN clocks[k] > 1e12 AND clocks[k] < 253402300800000
                THEN epoch_ms(floor(clocks[k])::BIGINT)
            WHEN clocks[k] >= -62135596800 AND clocks[k] < 253402300800
                THEN epoch_ms(floor(clocks[k] * 1000)::BIGINT) END
        FOR k IN present]) AS repaired,
    map(present, [
        CASE WHEN clocks[k] >= -62135596800000 AND clocks[k] < 253402300800000
            THEN make_timestamp(floor(clocks[k] * 1000)::BIGINT) END
        FOR k IN present]) AS strict_times,
    coalesce(texts['symbol'] <> '' AND clocks['symbol'] IS DISTINCT FROM 0
        AND (doc -> 'symbol')::VARCHAR NOT IN ('false', '[]', '{}'), false) AS names_a_symbol,
    CASE WHEN topic <> lower(topic) THEN NULL
        WHEN topic LIKE '%-prices' THEN 'tick' WHEN topic LIKE '%-market-data' THEN 'market'
        WHEN topic = 'technical-indicators' THEN 'indicator'
        WHEN topic = 'market-anomalies' THEN 'alert'
    END AS carries
FROM message_fields
