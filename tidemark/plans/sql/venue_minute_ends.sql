-- First and last price per venue, symbol and one-minute window, by arrival order.
WITH w AS (
    SELECT *, CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS window_id FROM trades
)
SELECT symbol, window_id,
    make_timestamp(window_id * 60000000) AS window_start,
    make_timestamp((window_id + 1) * 60000000) AS window_end,
    first(price ORDER BY arrival, "offset", topic, "partition") FILTER (WHERE topic = 'trades.north') AS north_first,
    last(price ORDER BY arrival, "offset", topic, "partition") FILTER (WHERE topic = 'trades.north') AS north_last,
    first(price ORDER BY arrival, "offset", topic, "partition") FILTER (WHERE topic = 'trades.south') AS south_first,
    last(price ORDER BY arrival, "offset", topic, "partition") FILTER (WHERE topic = 'trades.south') AS south_last
FROM w GROUP BY symbol, window_id
