-- Lateness under an event clock: watermark = M - 5 s + (arrival - arrival of the first trade with M).
WITH m AS (
    SELECT *, max({'ts': ts, 'na': -epoch_us(arrival), 'no': -"offset"}) OVER (
        PARTITION BY symbol ORDER BY arrival, "offset", topic, "partition"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
    FROM trades
), w AS (
    SELECT *, CASE WHEN mx IS NOT NULL THEN
        make_timestamp(epoch_us(mx.ts) - 5000000 + epoch_us(arrival) + mx.na)::TIMESTAMPTZ END AS watermark
    FROM m
)
SELECT topic, "partition", "offset", symbol, ts, watermark, coalesce(ts < watermark, false) AS is_late FROM w
