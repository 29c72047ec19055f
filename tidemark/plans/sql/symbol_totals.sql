-- Per-symbol totals; first and last price by arrival order.
SELECT symbol, count(*) AS trade_count, max(price) AS max_price, min(price) AS min_price,
    first(price ORDER BY arrival, "offset", topic, "partition") AS first_price,
    last(price ORDER BY arrival, "offset", topic, "partition") AS last_price,
    sum(quantity) AS total_quantity, min(ts) AS first_ts, max(ts) AS last_ts
FROM trades GROUP BY symbol
