SELECT symbol, count(*) AS requests, max(requested_at) AS last_requested,
    if(EXISTS (FROM usable), 'no_rows', 'empty_table') AS reason
FROM requested_symbols
WHERE symbol NOT IN (SELECT symbol FROM usable)
GROUP BY symbol
