SELECT tick_id, symbol, event_time, price, source, priority
FROM usable
JOIN feed_sources USING (source)
WHERE enabled
QUALIFY rank() OVER (
    PARTITION BY symbol, date_trunc('minute', event_time) ORDER BY priority, source) = 1
