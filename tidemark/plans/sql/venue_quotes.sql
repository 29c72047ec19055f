-- Latest price so far on each venue at every trade of a symbol.
SELECT topic, "partition", "offset", symbol,
    last_value(CASE WHEN topic = 'trades.north' THEN price END IGNORE NULLS) OVER w AS north_price,
    last_value(CASE WHEN topic = 'trades.south' THEN price END IGNORE NULLS) OVER w AS south_price
FROM trades
WINDOW w AS (PARTITION BY symbol ORDER BY arrival, "offset", topic, "partition" ROWS UNBOUNDED PRECEDING)
