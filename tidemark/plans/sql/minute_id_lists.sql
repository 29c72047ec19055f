-- Trade ids in arrival order and sorted distinct venues per symbol and minute.
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
    coalesce(list(trade_id ORDER BY arrival, "offset", topic, "partition") FILTER (WHERE trade_id IS NOT NULL), []) AS trade_ids,
    list_sort(list_distinct(list(topic))) AS venues,
    count(*) AS trade_count
FROM trades GROUP BY ALL
