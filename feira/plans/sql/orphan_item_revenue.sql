-- Revenue filed under placeholder labels, per month and missing relation.
WITH i AS ({staged_items}),
k AS (
  SELECT CAST(date_trunc('month', data_item) AS DATE) AS month, 'produto' AS kind, quantidade * valor_unitario AS a
  FROM i WHERE produto_id IS NULL OR produto_id NOT IN (SELECT produto_id FROM produtos WHERE produto_id IS NOT NULL)
  UNION ALL
  SELECT CAST(date_trunc('month', data_item) AS DATE), 'cliente', quantidade * valor_unitario
  FROM i WHERE cliente_id IS NULL OR cliente_id NOT IN (SELECT cliente_id FROM clientes WHERE cliente_id IS NOT NULL)
)
SELECT month, kind, count(*) AS items, CAST(round(sum(a), 2) AS DECIMAL(38,2)) AS revenue
FROM k GROUP BY ALL
