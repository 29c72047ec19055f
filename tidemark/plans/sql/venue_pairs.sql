-- All north/south trade pairings per symbol and one-second window.
WITH t AS (SELECT *, time_bucket(INTERVAL 1 SECOND, ts) AS window_start FROM trades),
n AS (SELECT symbol, window_start, "partition" AS north_partition, "offset" AS north_offset, price AS north_price FROM t WHERE topic = 'trades.north'),
s AS (SELECT symbol, window_start, "partition" AS south_partition, "offset" AS south_offset, price AS south_price FROM t WHERE topic = 'trades.south')
SELECT coalesce(n.symbol, s.symbol) AS symbol, coalesce(n.window_start, s.window_start) AS window_start,
    north_partition, north_offset, north_price, south_partition, south_offset, south_price
FROM n FULL OUTER JOIN s ON n.symbol = s.symbol AND n.window_start = s.window_start
