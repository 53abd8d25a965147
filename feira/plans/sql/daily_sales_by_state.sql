-- Daily sales per customer state.
WITH i AS ({staged_items}), c AS ({stage_customers})
SELECT CAST(i.data_item AS DATE) AS data, coalesce(c.estado, 'nao_informado') AS estado,
       count(*) AS itens, CAST(sum(i.quantidade) AS BIGINT) AS unidades,
       CAST(round(sum(i.quantidade * i.valor_unitario), 2) AS DECIMAL(38,2)) AS receita_total,
       count(DISTINCT i.cliente_id) AS clientes_distintos
FROM i LEFT JOIN c ON i.cliente_id = c.cliente_id
GROUP BY ALL
