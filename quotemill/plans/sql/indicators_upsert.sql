SELECT * FROM stored_indicators
