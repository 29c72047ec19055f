-- Record counts, offset and time ranges, bytes and keyless records per partition.
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS positions,
    min("offset") AS min_offset, max("offset") AS max_offset, min("timestamp") AS first_time, max("timestamp") AS last_time,
    sum(octet_length(value))::BIGINT AS value_bytes, count(*) FILTER (WHERE key IS NULL) AS null_keys
FROM trade_log GROUP BY ALL
