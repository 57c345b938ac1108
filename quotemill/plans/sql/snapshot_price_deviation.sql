SELECT snapshot_id, polled.symbol || 'USDT' AS pair, current_price, tick_id, price AS tick_price,
    100 * (current_price - price) / price AS deviation_pct
FROM snapshots AS polled
LEFT JOIN usable ON usable.symbol = polled.symbol || 'USDT'
    AND usable.event_time BETWEEN polled.event_time - INTERVAL 5 MINUTE AND polled.event_time
WHERE isfinite(current_price) AND current_price > 0
QUALIFY row_number() OVER (
    PARTITION BY snapshot_id ORDER BY usable.event_time DESC, tick_id DESC) = 1
