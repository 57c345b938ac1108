WITH RECURSIVE linked AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other
    FROM symbol_correlations
    WHERE correlation >= 0.7
),
reach AS (
    SELECT DISTINCT symbol, symbol AS reached FROM usable
    UNION
    SELECT reach.symbol, other FROM reach JOIN linked ON linked.symbol = reached
)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM linked WHERE linked.symbol = reach.symbol) AS links
FROM reach
GROUP BY symbol
