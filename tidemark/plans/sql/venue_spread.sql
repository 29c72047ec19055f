-- Spread between venues at each trade once both venues have a price.
SELECT topic, "partition", "offset", symbol, north_price, south_price,
    abs(north_price - south_price) AS spread,
    CASE WHEN north_price <> 0 THEN abs(north_price - south_price) / north_price END AS spread_pct
FROM (
    SELECT topic, "partition", "offset", symbol,
        last_value(CASE WHEN topic = 'trades.north' THEN price END IGNORE NULLS) OVER w AS north_price,
        last_value(CASE WHEN topic = 'trades.south' THEN price END IGNORE NULLS) OVER w AS south_price
    FROM trades
    WINDOW w AS (PARTITION BY symbol ORDER BY arrival, "offset", topic, "partition" ROWS UNBOUNDED PRECEDING)
)
WHERE north_price IS NOT NULL AND south_price IS NOT NULL
