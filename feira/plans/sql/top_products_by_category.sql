-- The ten best-selling products by revenue per category.
WITH i AS ({staged_items}), p AS ({stage_products}),
per AS (
  SELECT produto_id, sum(quantidade * valor_unitario) AS r, CAST(sum(quantidade) AS BIGINT) AS u
  FROM i WHERE produto_id IS NOT NULL GROUP BY produto_id HAVING sum(quantidade * valor_unitario) IS NOT NULL
), ranked AS (
  SELECT coalesce(p.categoria, 'sem_categoria') AS categoria, per.produto_id, per.r, per.u,
         row_number() OVER (PARTITION BY coalesce(p.categoria, 'sem_categoria')
                            ORDER BY per.r DESC, per.produto_id ASC) AS rk
  FROM per LEFT JOIN p ON per.produto_id = p.produto_id
)
SELECT categoria, CAST(rk AS INTEGER) AS rank, produto_id,
       CAST(round(r, 2) AS DECIMAL(38,2)) AS receita_total, u AS unidades
FROM ranked WHERE rk <= 10
