-- One row per header entry of each log position.
SELECT topic, "partition", "offset", (i - 1)::INTEGER AS position, headers[i].key AS header_key, headers[i].value AS header_value
FROM (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", headers FROM trade_log),
     LATERAL (SELECT unnest(range(1, len(headers) + 1)) AS i)
WHERE headers IS NOT NULL AND len(headers) > 0
