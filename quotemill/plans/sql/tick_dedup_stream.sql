SELECT tick_id, symbol, event_time, source, price, arrived_at
FROM all_ticks
QUALIFY tick_id = min(tick_id) OVER (
    PARTITION BY symbol, event_time, source, price, price_change, volume, high, low)
