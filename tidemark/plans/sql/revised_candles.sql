-- Candles recomputed over all trades of windows that received late trades.
SELECT symbol, '1m' AS "interval",
    time_bucket(INTERVAL 1 MINUTE, ts) AS open_time,
    time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 59999 MILLISECOND AS close_time,
    first(price ORDER BY ts, arrival, "offset", topic, "partition") AS open,
    max(price) AS high, min(price) AS low,
    first(price ORDER BY ts DESC, arrival, "offset", topic, "partition") AS close,
    sum(quantity) AS volume, count(*) AS trade_count,
    count(*) FILTER (WHERE is_late) AS late_count
FROM flagged
GROUP BY symbol, time_bucket(INTERVAL 1 MINUTE, ts)
HAVING count(*) FILTER (WHERE is_late) > 0
