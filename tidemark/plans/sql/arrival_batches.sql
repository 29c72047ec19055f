-- Batches of 100 trades per symbol in arrival order, also split at 10-second idle gaps.
WITH b1 AS (
    SELECT *, lag(arrival) OVER (PARTITION BY symbol ORDER BY arrival, "offset", topic, "partition") AS prev FROM trades
), b2 AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(arrival) - epoch_us(prev) > 10000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY symbol ORDER BY arrival, "offset", topic, "partition" ROWS UNBOUNDED PRECEDING) AS run
    FROM b1
), b3 AS (
    SELECT *, (row_number() OVER (PARTITION BY symbol, run ORDER BY arrival, "offset", topic, "partition") - 1) // 100 AS chunk
    FROM b2
), b4 AS (
    SELECT symbol, run, coalesce(sum(nb) OVER (PARTITION BY symbol ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM (SELECT symbol, run, max(chunk) + 1 AS nb FROM b3 GROUP BY ALL)
)
SELECT symbol, (before + chunk)::BIGINT AS batch_no, min(arrival) AS first_arrival, max(arrival) AS last_arrival,
    count(*) AS trade_count, list(price ORDER BY arrival, "offset", topic, "partition") AS prices
FROM b3 JOIN b4 USING (symbol, run)
GROUP BY symbol, before + chunk
