-- One-minute candles of on-time trades, open windows flushed.
SELECT * FROM minute_candles
