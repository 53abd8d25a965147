-- Load checks per ingestion day on the raw tables.
WITH c AS (
  SELECT 'precos' AS t, _ingestion_date AS d, count(*) AS n, 0 AS nk FROM precos_concorrentes GROUP BY 2
  UNION ALL SELECT 'clientes', _ingestion_date, count(*), 0 FROM clientes GROUP BY 2
  UNION ALL SELECT 'produtos', _ingestion_date, count(*), 0 FROM produtos GROUP BY 2
  UNION ALL SELECT 'itens', _ingestion_date, count(*), 0 FROM itens_pedido GROUP BY 2
  UNION ALL SELECT 'pedidos', _ingestion_date, count(*),
                   count(*) FILTER (WHERE cliente_id IS NULL) + count(*) FILTER (WHERE produto_id IS NULL)
            FROM pedidos GROUP BY 2
), p AS (
  SELECT d,
    coalesce(sum(n) FILTER (WHERE t = 'precos'), 0) AS precos,
    coalesce(sum(n) FILTER (WHERE t = 'clientes'), 0) AS clientes,
    coalesce(sum(n) FILTER (WHERE t = 'produtos'), 0) AS produtos,
    coalesce(sum(n) FILTER (WHERE t = 'itens'), 0) AS itens,
    coalesce(sum(n) FILTER (WHERE t = 'pedidos'), 0) AS pedidos,
    coalesce(sum(nk) FILTER (WHERE t = 'pedidos'), 0) AS nk
  FROM c GROUP BY d
), r AS (SELECT *, CASE WHEN pedidos = 0 THEN 1.0 ELSE nk / (2.0 * pedidos) END AS rate FROM p)
SELECT d AS ingestion_date, 'precos_row_count' AS "check", 'warn' AS severity, CAST(precos AS DOUBLE) AS observed, precos >= 5 AS passed FROM r
UNION ALL SELECT d, 'clientes_row_count', 'error', CAST(clientes AS DOUBLE), clientes >= 1 FROM r
UNION ALL SELECT d, 'produtos_row_count', 'error', CAST(produtos AS DOUBLE), produtos >= 1 FROM r
UNION ALL SELECT d, 'itens_pedido_volume', 'error', CAST(itens AS DOUBLE), itens >= 4995000 FROM r
UNION ALL SELECT d, 'pedidos_null_rate', 'warn', CAST(rate AS DOUBLE), rate <= 0.30 FROM r
