-- Orders that a day's API fetch missed although an earlier and a later day returned them.
WITH replies AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at DESC, page_id DESC) AS n
  FROM paginas_api_dias WHERE http_status = 200 AND coalesce(CASE WHEN json_valid(body)
    THEN json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY' END, false)
), runs AS (SELECT run_id, min(fetched_at)::DATE AS dia FROM paginas_api_dias GROUP BY run_id),
orders AS (SELECT run_id, unnest(json_extract(body, '$.data[*]')) AS o FROM replies WHERE n = 1),
held AS (
  SELECT DISTINCT dia, (o ->> '$.pedido_id')::BIGINT AS pedido_id FROM orders JOIN runs USING (run_id)
  WHERE json_type(o, '$.pedido_id') IN ('UBIGINT', 'BIGINT')
), placed AS (
  SELECT d.dia, p.pedido_id, (SELECT max(h.dia) FROM held h WHERE h.pedido_id = p.pedido_id AND h.dia < d.dia) AS visto_antes,
    (SELECT min(h.dia) FROM held h WHERE h.pedido_id = p.pedido_id AND h.dia > d.dia) AS visto_depois
  FROM (SELECT DISTINCT dia FROM runs) d CROSS JOIN (SELECT DISTINCT pedido_id FROM held) p
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.dia = d.dia AND h.pedido_id = p.pedido_id)
)
SELECT * FROM placed WHERE visto_antes IS NOT NULL AND visto_depois IS NOT NULL
