-- Content-addressed corpus items from training requests.
WITH r AS (
    SELECT nullif(question, '') AS q, nullif("sql", '') AS s, nullif(ddl, '') AS d, nullif(documentation, '') AS doc
    FROM train_requests
), k AS (
    SELECT CASE
            WHEN q IS NOT NULL AND s IS NULL THEN 'rejected'
            WHEN doc IS NOT NULL THEN 'documentation'
            WHEN q IS NOT NULL AND s IS NOT NULL THEN 'sql'
            WHEN d IS NOT NULL THEN 'ddl'
        END AS kind, *
    FROM r
), c AS (
    SELECT kind, CASE kind WHEN 'documentation' THEN doc WHEN 'ddl' THEN d
        ELSE '{"question": ' || to_json(q)::VARCHAR || ', "sql": ' || to_json(s)::VARCHAR || '}' END AS content
    FROM k WHERE kind IN ('documentation', 'sql', 'ddl')
)
SELECT DISTINCT
    regexp_replace(substr(sha256(content), 1, 32), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5')
        || CASE kind WHEN 'sql' THEN '-sql' WHEN 'ddl' THEN '-ddl' ELSE '-doc' END AS id,
    kind AS training_data_type, content
FROM c
