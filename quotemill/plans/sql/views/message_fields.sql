-- Each message once. `texts`, `numbers` and `clocks` map a key to its text, to its numeric value
-- and to its value as an unquoted number. `unsound` lists the keys that are present but not
-- numeric, `garbled` those of them that are not null either.
SELECT *,
    json_keys(doc) AS present,
    map(present, [doc ->> k FOR k IN present]) AS texts,
    map(present, [if(isfinite(TRY_CAST(doc ->> k AS DOUBLE)), TRY_CAST(doc ->> k AS DOUBLE), NULL)
        FOR k IN present]) AS numbers,
    map(present, [if(json_type(doc -> k) = 'VARCHAR', NULL, TRY_CAST(doc ->> k AS DECIMAL(30, 6)))
        FOR k IN present]) AS clocks
FROM (SELECT DISTINCT * FROM deliveries)
