SELECT tick_id, symbol, price, if(isfinite(volume), volume, 0) AS volume, event_time, source,
    (year(event_time) * 100 + month(event_time))::INTEGER AS yyyymm,
    event_time < (SELECT date_trunc('month', max(arrived_at)) FROM all_ticks) AS compacted
FROM quotes
