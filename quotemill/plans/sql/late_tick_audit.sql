SELECT tick_id, partition_no, symbol, event_time,
    max(event_time) OVER earlier AS newest_before,
    (epoch_us(newest_before) - epoch_us(event_time)) // 1000 AS behind_ms
FROM all_ticks
WINDOW earlier AS (
    PARTITION BY partition_no ORDER BY tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY event_time < newest_before - INTERVAL 500 MILLISECOND
