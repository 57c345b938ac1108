-- Each symbol's last usable price per five minutes.
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, event_time) AS period_start,
    last(price ORDER BY event_time, tick_id) AS close_price
FROM usable
GROUP BY ALL
