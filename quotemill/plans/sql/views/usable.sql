-- Quotes with a price above zero.
SELECT * FROM quotes WHERE price > 0
