WITH last_arrival AS (
    SELECT make_timestamp(epoch_us(max(arrived_at))) AS as_of
    FROM (SELECT arrived_at FROM market_snapshots UNION ALL SELECT arrived_at FROM alert_inbox)
),
ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY confidence DESC, start_time DESC, origin DESC, origin_id DESC) AS place
    FROM trends, last_arrival
    WHERE start_time >= as_of - INTERVAL 24 HOUR
)
SELECT origin, origin_id, symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY place))::INT AS symbol_rank,
    if(place <= 100, place, NULL)::INT AS market_rank,
    trend_direction, strength, confidence, start_time
FROM ranked
QUALIFY symbol_rank <= 100
