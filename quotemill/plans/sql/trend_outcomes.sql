WITH priced AS (SELECT * FROM snapshots WHERE isfinite(current_price) AND current_price > 0),
outcomes AS (
    SELECT made.snapshot_id, made.symbol, made.current_price AS price,
        if(isfinite(made.price_change_24h) AND made.price_change_24h > 0, 'up', 'down')
            AS trend_direction,
        last(later.current_price ORDER BY later.event_time, later.snapshot_id) AS end_price
    FROM priced AS made
    LEFT JOIN priced AS later ON later.symbol = made.symbol AND later.event_time > made.event_time
        AND later.event_time <= made.event_time + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT symbol, trend_direction, count(*) AS calls, count(end_price) AS judged,
    count(*) FILTER (if(trend_direction = 'up', end_price > price, end_price < price)) AS hits,
    hits / nullif(judged, 0) AS hit_rate
FROM outcomes
GROUP BY symbol, trend_direction
