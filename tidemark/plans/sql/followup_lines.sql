-- Follow-up question lists split into one row per line.
SELECT run_id, (i - 1)::INTEGER AS position, parts[i] AS question
FROM (SELECT run_id, string_split(regexp_replace(followups, '(?m)^\d+\.\s*', '', 'g'), chr(10)) AS parts
      FROM query_runs WHERE followups IS NOT NULL),
     LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS i)
