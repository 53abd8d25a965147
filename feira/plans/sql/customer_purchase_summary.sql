-- Purchase summary per customer key of the staged items.
WITH i AS ({staged_items})
SELECT cliente_id, min(CAST(data_item AS DATE)) AS first_purchase,
       max(CAST(data_item AS DATE)) AS last_purchase, count(DISTINCT pedido_id) AS pedidos,
       count(*) AS itens, CAST(sum(quantidade) AS BIGINT) AS unidades,
       CAST(round(sum(quantidade * valor_unitario), 2) AS DECIMAL(38,2)) AS receita_total
FROM i WHERE cliente_id IS NOT NULL GROUP BY cliente_id
