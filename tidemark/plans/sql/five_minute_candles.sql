-- One-minute candles rolled up into five-minute candles.
SELECT symbol, '5m' AS "interval",
    time_bucket(INTERVAL 5 MINUTE, open_time) AS open_time,
    time_bucket(INTERVAL 5 MINUTE, open_time) + INTERVAL 299999 MILLISECOND AS close_time,
    first(open ORDER BY open_time) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY open_time) AS close, sum(volume) AS volume, sum(trade_count) AS trade_count
FROM minute_candles
GROUP BY symbol, time_bucket(INTERVAL 5 MINUTE, open_time)
