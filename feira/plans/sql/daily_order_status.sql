-- Order funnel mart: dated staged orders per order day and status.
WITH o AS ({stage_orders})
SELECT CAST(data_pedido AS DATE) AS data, status, count(*) AS total_pedidos,
       CAST(sum(quantidade) AS BIGINT) AS unidades,
       CAST(round(sum(quantidade * valor_unitario), 2) AS DECIMAL(38,2)) AS receita_total
FROM o WHERE data_pedido IS NOT NULL
GROUP BY ALL
