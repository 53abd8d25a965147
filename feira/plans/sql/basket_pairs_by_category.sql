-- Pairs of product categories in one order, with support and lift.
WITH items AS ({staged_items}), products AS ({stage_products}), baskets AS (
  SELECT DISTINCT pedido_id, coalesce(p.categoria, 'sem_categoria') AS categoria
  FROM items i LEFT JOIN products p USING (produto_id) WHERE pedido_id IS NOT NULL
), held AS (SELECT categoria, count(*) AS n FROM baskets GROUP BY categoria),
total AS (SELECT count(DISTINCT pedido_id) AS n FROM baskets),
pairs AS (
  SELECT a.categoria AS a, b.categoria AS b, count(*) AS n
  FROM baskets a JOIN baskets b USING (pedido_id) WHERE a.categoria < b.categoria GROUP BY 1, 2
)
SELECT a AS categoria_a, b AS categoria_b, p.n AS pedidos, p.n / total.n AS support,
       p.n::DOUBLE * total.n / (x.n::DOUBLE * y.n) AS lift
FROM pairs p JOIN held x ON x.categoria = a JOIN held y ON y.categoria = b CROSS JOIN total
