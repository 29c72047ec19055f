-- On-time trades as candles of 1, 5, 15 and 60 minutes.
SELECT symbol, lbl AS "interval",
    time_bucket(to_minutes(m), ts) AS open_time,
    time_bucket(to_minutes(m), ts) + to_minutes(m) - INTERVAL 1 MILLISECOND AS close_time,
    first(price ORDER BY ts, arrival, "offset", topic, "partition") AS open,
    max(price) AS high, min(price) AS low,
    first(price ORDER BY ts DESC, arrival, "offset", topic, "partition") AS close,
    sum(quantity) AS volume, count(*) AS trade_count
FROM flagged, (VALUES (1, '1m'), (5, '5m'), (15, '15m'), (60, '1h')) AS sizes(m, lbl)
WHERE NOT is_late
GROUP BY symbol, lbl, m, time_bucket(to_minutes(m), ts)
