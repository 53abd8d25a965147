-- Orders by status change between consecutive ingestion days.
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY pedido_id, _ingestion_date
    ORDER BY updated_at DESC NULLS LAST, cliente_id DESC NULLS LAST, produto_id DESC NULLS LAST,
             quantidade DESC NULLS LAST, valor_unitario DESC NULLS LAST, status DESC NULLS LAST,
             data_pedido DESC NULLS LAST, _ingestion_run_id DESC NULLS LAST) AS rn
  FROM pedidos WHERE pedido_id IS NOT NULL
), d AS (
  SELECT pedido_id, _ingestion_date AS day, lower(nullif(regexp_replace(status, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '')) AS st
  FROM r WHERE rn = 1
), days AS (
  SELECT day, lag(day) OVER (ORDER BY day) AS prev FROM (SELECT DISTINCT _ingestion_date AS day FROM pedidos)
), m AS (
  SELECT cur.day, CASE WHEN p.pedido_id IS NULL THEN 'novo' ELSE p.st END AS from_status, cur.st AS to_status
  FROM d cur JOIN days ON cur.day = days.day
  LEFT JOIN d p ON p.pedido_id = cur.pedido_id AND p.day = days.prev
  WHERE days.prev IS NOT NULL
)
SELECT day AS ingestion_date, from_status, to_status, count(*) AS pedidos
FROM m WHERE from_status IS DISTINCT FROM to_status GROUP BY ALL
