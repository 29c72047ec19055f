-- Candles whose window end is at or before the symbol's final watermark.
SELECT c.* FROM minute_candles c
JOIN (SELECT symbol, max(ts) - INTERVAL 5 SECOND AS wm FROM flagged WHERE NOT is_late GROUP BY symbol) w
  USING (symbol)
WHERE c.open_time + INTERVAL 1 MINUTE <= w.wm
