WITH flagged AS (
    SELECT *, topic IN (SELECT topic FROM messages WHERE carries IS NOT NULL) AS routed
    FROM deliveries
)
SELECT topic, partition_no, routed, count(*) AS deliveries,
    count(*) FILTER (is_object AND routed) AS processed,
    count(*) FILTER (is_object AND NOT routed) AS skipped,
    count(*) FILTER (NOT is_object) AS errors,
    max(arrived_at) FILTER (is_object AND routed) AS last_data_time
FROM flagged
GROUP BY ALL
