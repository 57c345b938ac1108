SELECT * FROM tick_candles
