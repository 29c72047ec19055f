-- Every trade with its symbol's watermark at arrival and whether it is late.
SELECT topic, "partition", "offset", symbol, ts, watermark, is_late FROM flagged
