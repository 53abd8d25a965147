-- Archived pages: every page as fetched, with its UTC fetch date.
SELECT page_id, url, fetched_at, html, CAST(timezone('UTC', fetched_at) AS DATE) AS archive_date
FROM paginas_concorrentes
