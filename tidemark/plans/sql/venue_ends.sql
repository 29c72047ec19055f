-- First and last price per venue and symbol by arrival order.
SELECT symbol,
    first(price ORDER BY arrival, "offset", topic, "partition") FILTER (WHERE topic = 'trades.north') AS north_first,
    last(price ORDER BY arrival, "offset", topic, "partition") FILTER (WHERE topic = 'trades.north') AS north_last,
    first(price ORDER BY arrival, "offset", topic, "partition") FILTER (WHERE topic = 'trades.south') AS south_first,
    last(price ORDER BY arrival, "offset", topic, "partition") FILTER (WHERE topic = 'trades.south') AS south_last
FROM trades GROUP BY symbol
