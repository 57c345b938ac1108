SELECT request_id, entry_no, symbol, regexp_full_match(symbol, '[\pL\pN]{3,}') AS valid,
    entry_no > min(entry_no) OVER (PARTITION BY request_id, symbol) AS repeated
FROM (
    SELECT request_id, unnest(entries) AS symbol, generate_subscripts(entries, 1)::INT AS entry_no
    FROM requests)
WHERE symbol <> ''
