-- Typed agent messages after dropping duplicated shipments; rejects left out.
WITH l AS (
    SELECT min(line_id) AS line_id, session_id, received_at, raw FROM agent_messages GROUP BY session_id, received_at, raw
), j AS (
    SELECT *, CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS o FROM l
), t AS (
    SELECT line_id, session_id, o,
        CASE WHEN json_type(o, '$.type') = 'VARCHAR' THEN json_extract_string(o, '$.type') END AS type,
        coalesce(json_type(o, '$.message.content'), '') AS ct
    FROM j
), v AS (
    SELECT * FROM t WHERE o IS NOT NULL AND (
        (type = 'user' AND ct IN ('VARCHAR', 'ARRAY'))
        OR (type = 'assistant' AND ct = 'ARRAY' AND coalesce(json_type(o, '$.message.model'), 'NULL') <> 'NULL')
        OR (type = 'system' AND coalesce(json_type(o, '$.subtype'), 'NULL') <> 'NULL')
        OR (type = 'result' AND coalesce(json_type(o, '$.subtype'), 'NULL') <> 'NULL'
            AND coalesce(json_type(o, '$.duration_ms'), 'NULL') <> 'NULL' AND coalesce(json_type(o, '$.duration_api_ms'), 'NULL') <> 'NULL'
            AND coalesce(json_type(o, '$.is_error'), 'NULL') <> 'NULL' AND coalesce(json_type(o, '$.num_turns'), 'NULL') <> 'NULL'
            AND coalesce(json_type(o, '$.session_id'), 'NULL') <> 'NULL')
        OR (type = 'stream_event' AND coalesce(json_type(o, '$.uuid'), 'NULL') <> 'NULL'
            AND coalesce(json_type(o, '$.event'), 'NULL') <> 'NULL' AND coalesce(json_type(o, '$.session_id'), 'NULL') <> 'NULL'))
)
SELECT line_id, session_id, type,
    CASE WHEN type IN ('system', 'result') THEN json_extract_string(o, '$.subtype') END AS subtype,
    CASE WHEN type = 'assistant' THEN json_extract_string(o, '$.message.model') END AS model,
    CASE WHEN type = 'result' THEN try_cast(json_extract_string(o, '$.num_turns') AS BIGINT) END AS num_turns,
    CASE WHEN type = 'result' THEN try_cast(json_extract_string(o, '$.total_cost_usd') AS DOUBLE) END AS total_cost_usd,
    CASE WHEN type = 'result' THEN try_cast(json_extract_string(o, '$.duration_ms') AS BIGINT) END AS duration_ms,
    CASE WHEN type IN ('user', 'assistant') THEN
        (CASE WHEN ct = 'ARRAY' THEN json_array_length(o, '$.message.content') ELSE 0 END)::INTEGER END AS blocks
FROM v
