-- What became of each training request: its item kind, rejected, waiting for a question, or empty.
SELECT request_id, requested_at,
    CASE
        WHEN nullif(question, '') IS NOT NULL AND nullif("sql", '') IS NULL THEN 'rejected'
        WHEN nullif(documentation, '') IS NOT NULL THEN 'documentation'
        WHEN nullif(question, '') IS NOT NULL AND nullif("sql", '') IS NOT NULL THEN 'sql'
        WHEN nullif(ddl, '') IS NOT NULL THEN 'ddl'
        WHEN nullif("sql", '') IS NOT NULL THEN 'needs_question'
        ELSE 'empty'
    END AS outcome
FROM train_requests
