-- Pages of the allowed hosts, path glob '/*' and content type text/html.
SELECT page_id, url, fetched_at, status, content_type, html
FROM fetched_pages
WHERE lower(regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]*)', 1)) IN ('wiki.alder.test', 'docs.dunmore.test')
  AND regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)', 1) LIKE '/%'
  AND lower(trim(split_part(content_type, ';', 1))) = 'text/html'
