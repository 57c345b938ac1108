WITH sent AS (
    SELECT *, epoch_ms(event_ms) AS event_time FROM feed_ingest_job WHERE symbol <> ''
),
fitting AS (SELECT * FROM sent WHERE length(symbol) <= 20 AND year(event_time) BETWEEN 1 AND 9999),
offered AS (
    SELECT symbol, event_time, [frame_id] AS place, price, price_change, volume,
        greatest(abs(high), abs(low)) AS extreme
    FROM fitting
    UNION ALL
    SELECT symbol, event_time, [poll_id, item_no], current_price, price_change_24h, volume_24h, 0
    FROM market_poll_ingest_job
    WHERE length(symbol) BETWEEN 1 AND 20
),
newest_price AS (
    SELECT symbol, TRY_CAST(price::VARCHAR AS DECIMAL(20, 8))::DOUBLE AS rounded,
        TRY_CAST(nullif(price_change, 0)::VARCHAR AS DECIMAL(10, 4))::DOUBLE AS change_24h
    FROM offered
    WHERE rounded > 0 AND coalesce(volume, 0) >= 0 AND greatest(volume, extreme) < 1e12
        AND abs(coalesce(price_change, 0)) < 1e6
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, place DESC) = 1
),
-- The signal processor times a tick whose clock says 0 by its arrival, which is the present.
last_window AS (
    SELECT symbol, floor(if(event_ms = 0, epoch_ms(now()), event_ms) / 20000) AS bucket_start,
        list(price ORDER BY event_time, frame_id) AS p
    FROM fitting
    WHERE price > 0
    GROUP BY symbol, bucket_start
    HAVING max(price) < 1e12
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bucket_start DESC) = 1
),
exact_reading AS (
    SELECT symbol,
        list_sum([greatest(p[i + 1] - p[i], 0) FOR i IN range(1, 15)]) AS gains,
        list_sum([greatest(p[i] - p[i + 1], 0) FOR i IN range(1, 15)]) AS losses,
        CASE WHEN len(p) < 15 THEN 50 WHEN losses = 0 THEN 100
            ELSE 100 * gains / (gains + losses) END AS rsi,
        if(len(p) < 26, 0, list_reduce(p, lambda ema, x: ema + (x - ema) * 2 / 13)
            - list_reduce(p, lambda ema, x: ema + (x - ema) * 2 / 27)) AS macd
    FROM last_window
),
newest_reading AS (
    SELECT symbol, nullif(round(rsi, 4), 0) AS rsi, nullif(round(macd, 8), 0) AS macd
    FROM exact_reading
),
spikes AS (
    SELECT symbol, count(*) AS fired
    FROM fitting
    WHERE abs(price_change) > 2.5
        AND (event_ms = 0 OR event_time >= (SELECT max(received_at) FROM frames) - INTERVAL 24 HOUR)
    GROUP BY symbol
)
SELECT symbol, rounded AS price, change_24h,
    CASE WHEN change_24h > 0 THEN 'up' WHEN change_24h < 0 THEN 'down' ELSE 'flat' END AS direction,
    rsi,
    CASE WHEN rsi > 70 THEN 'Overbought' WHEN rsi < 30 THEN 'Oversold'
        WHEN rsi IS NOT NULL THEN 'Normal' END AS rsi_state,
    macd,
    CASE WHEN macd > 0 THEN 'Bullish' WHEN macd < 0 THEN 'Bearish' END AS macd_state,
    coalesce(fired, 0) AS critical_alerts
FROM newest_price
LEFT JOIN newest_reading USING (symbol)
LEFT JOIN spikes USING (symbol)
