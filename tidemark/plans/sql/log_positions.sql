-- One row per log position.
SELECT DISTINCT ON (topic, "partition", "offset") * FROM trade_log
