SELECT partition_no, symbol, count(*) AS estimated_ticks,
    (sum(count(*)) OVER (PARTITION BY partition_no))::BIGINT AS partition_ticks
FROM ticks
WHERE symbol <> ''
GROUP BY partition_no, symbol
QUALIFY 50 * estimated_ticks >= partition_ticks
