-- Records and bytes per topic and minute of arrival time.
SELECT topic, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start, count(*) AS records,
    sum(octet_length(value))::BIGINT AS value_bytes
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM trade_log) GROUP BY ALL
