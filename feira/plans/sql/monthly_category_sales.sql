-- Monthly sales per product category.
WITH i AS ({staged_items}), p AS ({stage_products})
SELECT CAST(date_trunc('month', i.data_item) AS DATE) AS month,
       coalesce(p.categoria, 'sem_categoria') AS categoria,
       count(DISTINCT i.produto_id) AS produtos_distintos, count(*) AS itens,
       CAST(sum(i.quantidade) AS BIGINT) AS unidades,
       CAST(round(sum(i.quantidade * i.valor_unitario), 2) AS DECIMAL(38,2)) AS receita_total
FROM i LEFT JOIN p ON i.produto_id = p.produto_id
GROUP BY ALL
