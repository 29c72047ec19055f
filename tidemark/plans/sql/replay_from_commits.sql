-- Log records from each group's latest committed offset onward.
WITH c AS (
    SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed
    FROM offset_commits GROUP BY ALL
), r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", key, value FROM trade_log)
SELECT c.group_id, r.topic, r."partition", r."offset", r."timestamp", r.key, r.value
FROM r JOIN c ON r.topic = c.topic AND r."partition" = c."partition" AND r."offset" >= c.committed
