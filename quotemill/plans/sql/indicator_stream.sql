SELECT * EXCLUDE (window_seconds) FROM window_indicators WHERE window_seconds = 20
