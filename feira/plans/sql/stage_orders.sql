-- Staged API orders: newest version per pedido_id, price stripped, status and times cleaned.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY pedido_id
    ORDER BY _ingestion_date DESC, updated_at DESC NULLS LAST, cliente_id DESC NULLS LAST,
             produto_id DESC NULLS LAST, quantidade DESC NULLS LAST,
             valor_unitario DESC NULLS LAST, status DESC NULLS LAST,
             data_pedido DESC NULLS LAST, _ingestion_run_id DESC NULLS LAST) AS rn
  FROM pedidos WHERE pedido_id IS NOT NULL
), t AS (
  SELECT *, regexp_replace(data_pedido, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g') AS dp,
            regexp_replace(updated_at, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g') AS ua
  FROM ranked WHERE rn = 1
)
SELECT pedido_id, cliente_id, produto_id, quantidade,
  try_cast(regexp_replace(valor_unitario, '[^0-9.]', '', 'g') AS DECIMAL(38,9)) AS valor_unitario,
  lower(nullif(regexp_replace(status, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '')) AS status,
  CASE WHEN regexp_full_match(dp, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?')
       THEN try_cast(replace(dp, 'T', ' ') AS TIMESTAMP) END AS data_pedido,
  CASE WHEN regexp_full_match(ua, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?')
       THEN try_cast(replace(ua, 'T', ' ') AS TIMESTAMP) END AS updated_at
FROM t
