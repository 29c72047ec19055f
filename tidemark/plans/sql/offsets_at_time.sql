-- First offset at or after 2026-01-27T00:00:00Z per partition.
SELECT topic, "partition",
    min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-01-27 00:00:00+00') AS "offset",
    arg_min("timestamp", "offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-01-27 00:00:00+00') AS "timestamp"
FROM trade_log GROUP BY ALL
