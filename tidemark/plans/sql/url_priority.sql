-- Keyword share and path depth score of every fetched URL.
WITH p AS (
    SELECT page_id, url, regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path FROM fetched_pages
)
SELECT page_id, url,
    ((CASE WHEN contains(lower(url), 'kor') THEN 1 ELSE 0 END) + (CASE WHEN contains(lower(url), 'lum') THEN 1 ELSE 0 END)
      + (CASE WHEN contains(lower(url), 'ren') THEN 1 ELSE 0 END)) / 3.0 AS keyword_score,
    len(list_filter(string_split(path, '/'), lambda s: s <> ''))::INTEGER AS depth,
    1.0 / (1 + len(list_filter(string_split(path, '/'), lambda s: s <> ''))) AS depth_score
FROM p
