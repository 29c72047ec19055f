-- Volume per symbol over 5-minute windows starting every minute.
SELECT symbol, w AS window_start, w + INTERVAL 5 MINUTE AS window_end, sum(quantity) AS volume, count(*) AS trade_count
FROM (SELECT symbol, quantity, time_bucket(INTERVAL 1 MINUTE, ts) - to_minutes(k) AS w
      FROM trades, range(0, 5) r(k))
GROUP BY symbol, w
