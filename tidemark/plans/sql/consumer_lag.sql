-- Committed position, log start and end, and lag per group and partition.
WITH c AS (
    SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed
    FROM offset_commits GROUP BY ALL
), e AS (
    SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS highwater FROM trade_log GROUP BY ALL
)
SELECT group_id, topic, "partition", committed, log_start, highwater, highwater - committed AS lag
FROM c LEFT JOIN e USING (topic, "partition")
