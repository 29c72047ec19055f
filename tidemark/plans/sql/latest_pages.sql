-- The latest fetch of each URL, ties to the larger page_id.
SELECT url, page_id, fetched_at, status, content_type, html
FROM fetched_pages
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
