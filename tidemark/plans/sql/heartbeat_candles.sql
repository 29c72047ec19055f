-- One-minute candles where clock ticks also raise the watermark of symbols seen before them.
WITH firsts AS (SELECT symbol, min(arrival) AS first_arrival FROM trades GROUP BY symbol),
seq AS (
    SELECT symbol, arrival AS t, 1 AS kind, "offset", topic, "partition", ts AS v FROM trades
    UNION ALL
    SELECT f.symbol, c.sent_at, 0, c.tick_id, NULL, NULL, c.tick_time
    FROM clock_ticks c JOIN firsts f ON c.sent_at > f.first_arrival
), wm AS (
    SELECT *, max(v) OVER (PARTITION BY symbol ORDER BY t, kind, "offset", topic, "partition"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
    FROM seq
), ontime AS (
    SELECT tr.* FROM trades tr JOIN wm ON wm.kind = 1 AND tr.symbol = wm.symbol AND tr.topic = wm.topic
        AND tr."partition" = wm."partition" AND tr."offset" = wm."offset"
    WHERE NOT coalesce(tr.ts < wm.watermark, false)
)
SELECT symbol, '1m' AS "interval",
    time_bucket(INTERVAL 1 MINUTE, ts) AS open_time,
    time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 59999 MILLISECOND AS close_time,
    first(price ORDER BY ts, arrival, "offset", topic, "partition") AS open,
    max(price) AS high, min(price) AS low,
    first(price ORDER BY ts DESC, arrival, "offset", topic, "partition") AS close,
    sum(quantity) AS volume, count(*) AS trade_count
FROM ontime GROUP BY symbol, time_bucket(INTERVAL 1 MINUTE, ts)
