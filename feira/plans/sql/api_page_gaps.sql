-- Ranges of API pages of which no reply counts, found by listing every page of every run.
WITH replies AS (
  SELECT *, http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
    AND json_type(body, '$.data') = 'ARRAY' END, false) AS ok FROM paginas_api_dias WHERE page >= 1
), last AS (
  SELECT run_id, max(page) AS page FROM replies GROUP BY run_id
), ends AS (
  SELECT l.run_id, l.page + coalesce((SELECT (r.body ->> '$.has_next' = 'true')::INT FROM replies r
    WHERE r.run_id = l.run_id AND r.page = l.page AND r.ok ORDER BY fetched_at DESC, page_id DESC LIMIT 1), 0) AS stop
  FROM last l
), missing AS (
  SELECT e.run_id, p.page, p.page - row_number() OVER (PARTITION BY e.run_id ORDER BY p.page) AS gap
  FROM ends e, LATERAL (SELECT unnest(range(1, e.stop + 1)) AS page) p
  WHERE NOT EXISTS (SELECT 1 FROM replies r WHERE r.run_id = e.run_id AND r.page = p.page AND r.ok)
)
SELECT m.run_id, min(m.page)::BIGINT AS from_page, max(m.page)::BIGINT AS to_page, count(DISTINCT m.page) AS pages,
  count(r.page_id) AS failed_replies, max(r.fetched_at) AS last_reply_at
FROM missing m LEFT JOIN replies r ON r.run_id = m.run_id AND r.page = m.page
GROUP BY m.run_id, m.gap
