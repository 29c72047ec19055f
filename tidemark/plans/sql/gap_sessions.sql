-- Sessions per symbol split where consecutive trades (by ts) are over 30 minutes apart.
WITH g AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY symbol ORDER BY ts, arrival, "offset" ROWS UNBOUNDED PRECEDING) AS sid
    FROM (SELECT *, lag(ts) OVER (PARTITION BY symbol ORDER BY ts, arrival, "offset") AS prev FROM trades)
)
SELECT symbol, min(ts) AS session_start, max(ts) AS session_close, count(*) AS trade_count,
    sum(quantity) AS volume, sum(quantity) / count(*) AS mean_quantity
FROM g GROUP BY symbol, sid
