SELECT * FROM window_indicators
