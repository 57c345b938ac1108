-- Market snapshots with a symbol, upper-cased.
SELECT * REPLACE (upper(symbol) AS symbol, make_timestamp(epoch_us(event_time)) AS event_time)
FROM market_snapshots
WHERE symbol <> ''
