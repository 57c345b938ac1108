-- The correlation of every two symbols with enough hours in common.
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_hours,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN corr(a.value, b.value) END AS correlation
FROM hourly_returns AS a
JOIN hourly_returns AS b ON a.hour_start = b.hour_start AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING count(*) >= 12
