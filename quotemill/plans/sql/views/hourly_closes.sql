-- Each symbol's last usable price per hour.
SELECT symbol, date_trunc('hour', event_time) AS hour_start,
    last(price ORDER BY event_time, tick_id) AS close_price
FROM usable
GROUP BY ALL
