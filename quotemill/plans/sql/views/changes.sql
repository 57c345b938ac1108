-- Ticks with a finite 24-hour change, and its size.
SELECT *, abs(price_change) AS size FROM all_ticks WHERE symbol <> '' AND isfinite(price_change)
