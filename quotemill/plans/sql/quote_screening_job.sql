WITH neighbours AS (
    SELECT tick_id, price, volume, event_time,
        list({'time': event_time, 'value': price}) OVER (PARTITION BY symbol
            ORDER BY event_time, tick_id ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING) AS around,
        list([price, volume]) OVER (PARTITION BY symbol, source
            ORDER BY event_time, tick_id ROWS 7 PRECEDING) AS earlier
    FROM all_ticks
    WHERE symbol <> '' AND isfinite(price) AND price > 0
),
judged AS (
    SELECT tick_id,
        [it.value FOR it IN around IF abs(epoch_us(it.time) - epoch_us(event_time)) <= 1800000000]
            AS near,
        if(len(near) >= 5, list_median(near), NULL) AS median_price,
        CASE WHEN round(abs(100 * (price - median_price) / median_price), 4) > 1.5 THEN 'stray'
            WHEN len([1 FOR it IN earlier IF it[1] = price AND it[2] IS NOT DISTINCT FROM volume])
                = 8 THEN 'stuck'
            ELSE 'sound' END AS verdict
    FROM neighbours
)
SELECT tick_id, symbol, median_price, coalesce(verdict, 'unusable') AS verdict
FROM all_ticks
LEFT JOIN judged USING (tick_id)
