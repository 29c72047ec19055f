-- One-minute candles with open and close by arrival order.
SELECT symbol, '1m' AS "interval",
    time_bucket(INTERVAL 1 MINUTE, ts) AS open_time,
    time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 59999 MILLISECOND AS close_time,
    first(price ORDER BY arrival, "offset", topic, "partition") AS open,
    max(price) AS high, min(price) AS low,
    last(price ORDER BY arrival, "offset", topic, "partition") AS close,
    sum(quantity) AS volume, count(*) AS trade_count
FROM trades
GROUP BY symbol, time_bucket(INTERVAL 1 MINUTE, ts)
