SELECT tick_id, 'PRICE_MOVEMENT' AS alert_type, symbol, price_change, price, 'medium' AS severity,
    event_time
FROM quotes
WHERE quote_volatility > 1.5
UNION ALL
SELECT tick_id, 'VOLATILITY_SPIKE', symbol, abs(price_change), price, NULL, event_time
FROM quotes
WHERE quote_volatility > 2.5
