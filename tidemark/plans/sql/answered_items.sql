-- Question/SQL items from runs that returned rows.
WITH e AS (
    SELECT question, llm_response AS r,
        regexp_extract_all(llm_response, '(?is)\bCREATE\s+TABLE\b.*?\bAS\b.*?;', 0) AS m1,
        regexp_extract_all(llm_response, '(?is)\bWITH\b .*?;', 0) AS m2,
        regexp_extract_all(llm_response, '(?is)\bSELECT\b .*?;', 0) AS m3,
        regexp_extract_all(llm_response, '(?is)```sql\s*\n(.*?)```', 1) AS m4,
        regexp_extract_all(llm_response, '(?is)```(.*?)```', 1) AS m5
    FROM query_runs WHERE error IS NULL AND row_count > 0
), s AS (
    SELECT question, coalesce(m1[-1], m2[-1], m3[-1],
        regexp_replace(m4[-1], '^\s+|\s+$', '', 'g'), regexp_replace(m5[-1], '^\s+|\s+$', '', 'g'), r) AS q_sql
    FROM e
), c AS (
    SELECT '{"question": ' || to_json(question)::VARCHAR || ', "sql": ' || to_json(q_sql)::VARCHAR || '}' AS content FROM s
)
SELECT DISTINCT regexp_replace(substr(sha256(content), 1, 32), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') || '-sql' AS id,
    'sql' AS training_data_type, content
FROM c
