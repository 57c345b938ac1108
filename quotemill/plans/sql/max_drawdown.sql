WITH peaks AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY event_time, tick_id) AS peak_price
    FROM usable
)
SELECT symbol, 100 * (peak_price - price) / peak_price AS drawdown_pct, peak_price,
    min(event_time) OVER (PARTITION BY symbol, peak_price) AS peak_time,
    price AS trough_price, event_time AS trough_time
FROM peaks
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown_pct DESC, event_time, tick_id) = 1
