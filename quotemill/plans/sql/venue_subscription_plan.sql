SELECT symbol, venue,
    (SELECT min(venue_symbol) FROM venue_symbols AS listed
        WHERE listed.symbol = demand.symbol AND listed.venue = venues.venue) AS venue_symbol,
    (symbol, venue) IN (SELECT (symbol, venue) FROM venue_symbols) AS available,
    requests
FROM (SELECT symbol, count(*) AS requests FROM requested_symbols GROUP BY ALL) AS demand,
    (SELECT DISTINCT venue FROM venue_symbols) AS venues
