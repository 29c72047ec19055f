-- Late trades with the window they would have joined.
SELECT topic, "partition", "offset", symbol, price, quantity, ts, trade_id, watermark,
    time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
    time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 59999 MILLISECOND AS window_end
FROM flagged WHERE is_late
