-- Monthly change in revenue per category by volume, price and assortment, product by product.
WITH items AS ({staged_items}), products AS ({stage_products}), sold AS (
  SELECT produto_id, date_trunc('month', data_item)::DATE AS month, sum(quantidade)::DOUBLE AS u,
    sum(quantidade * valor_unitario)::DOUBLE AS r
  FROM items WHERE data_item IS NOT NULL AND produto_id IS NOT NULL AND quantidade IS NOT NULL
    AND valor_unitario IS NOT NULL GROUP BY ALL
), months AS (
  SELECT unnest(range((SELECT min(month) FROM sold)::TIMESTAMP + INTERVAL 1 MONTH,
    (SELECT max(month) FROM sold)::TIMESTAMP + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS month
), compared AS (
  SELECT m.month, p.produto_id, coalesce(now.u, 0) AS u1, coalesce(now.r, 0) AS r1, coalesce(old.u, 0) AS u0,
    coalesce(old.r, 0) AS r0
  FROM months m CROSS JOIN (SELECT DISTINCT produto_id FROM sold) p
  LEFT JOIN sold now ON now.produto_id = p.produto_id AND now.month = m.month
  LEFT JOIN sold old ON old.produto_id = p.produto_id AND old.month = (m.month - INTERVAL 1 MONTH)::DATE
  WHERE now.u IS NOT NULL OR old.u IS NOT NULL
)
SELECT month, coalesce(p.categoria, 'sem_categoria') AS categoria, sum(r1) AS receita, sum(r0) AS receita_anterior,
  sum(CASE WHEN u0 > 0 AND u1 > 0 THEN (u1 - u0) * r0 / u0 ELSE 0 END) AS efeito_volume,
  sum(CASE WHEN u0 > 0 AND u1 > 0 THEN r1 - u1 * r0 / u0 ELSE 0 END) AS efeito_preco,
  sum(CASE WHEN u0 > 0 AND u1 > 0 THEN 0 ELSE r1 - r0 END) AS efeito_sortimento
FROM compared LEFT JOIN products p USING (produto_id) GROUP BY ALL
