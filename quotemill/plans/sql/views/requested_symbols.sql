-- The distinct valid symbols of each request.
SELECT DISTINCT request_id, requested_at, symbol
FROM (SELECT *, unnest(entries) AS symbol FROM requests)
WHERE regexp_full_match(symbol, '[\pL\pN]{3,}')
