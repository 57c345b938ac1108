-- Requests with their cleaned entries.
SELECT * REPLACE (make_timestamp(epoch_us(requested_at)) AS requested_at),
    [upper(regexp_replace(piece, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
        FOR piece IN string_split(symbols, ',')] AS entries
FROM symbol_requests
