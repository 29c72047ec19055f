-- The SQL statement of each model response.
WITH e AS (
    SELECT run_id, llm_response AS r,
        regexp_extract_all(llm_response, '(?is)\bCREATE\s+TABLE\b.*?\bAS\b.*?;', 0) AS m1,
        regexp_extract_all(llm_response, '(?is)\bWITH\b .*?;', 0) AS m2,
        regexp_extract_all(llm_response, '(?is)\bSELECT\b .*?;', 0) AS m3,
        regexp_extract_all(llm_response, '(?is)```sql\s*\n(.*?)```', 1) AS m4,
        regexp_extract_all(llm_response, '(?is)```(.*?)```', 1) AS m5
    FROM query_runs
)
SELECT run_id, coalesce(m1[-1], m2[-1], m3[-1],
    regexp_replace(m4[-1], '^\s+|\s+$', '', 'g'), regexp_replace(m5[-1], '^\s+|\s+$', '', 'g'), r) AS "sql"
FROM e
