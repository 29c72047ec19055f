-- Hourly OHLCV candles over all trades, no watermark.
SELECT symbol, '1h' AS "interval",
    time_bucket(INTERVAL 1 HOUR, ts) AS open_time,
    time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 3599999 MILLISECOND AS close_time,
    first(price ORDER BY ts, arrival, "offset", topic, "partition") AS open,
    max(price) AS high, min(price) AS low,
    first(price ORDER BY ts DESC, arrival, "offset", topic, "partition") AS close,
    sum(quantity) AS volume, count(*) AS trade_count
FROM trades
GROUP BY symbol, time_bucket(INTERVAL 1 HOUR, ts)
