SELECT symbol, price AS current_price, if(isfinite(volume), volume, 0) AS current_volume,
    event_time AS last_update
FROM (
    SELECT tick_id AS id, symbol, price, volume, event_time FROM quotes
    UNION ALL
    SELECT snapshot_id, symbol, current_price, volume_24h, event_time
    FROM snapshots
    WHERE isfinite(current_price))
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, id DESC, price DESC) = 1
