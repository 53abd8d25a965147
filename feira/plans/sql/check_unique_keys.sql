-- Keys delivered more than once within one ingestion day.
SELECT 'clientes' AS table_name, _ingestion_date AS ingestion_date, cliente_id AS key_value, count(*) AS n
FROM clientes WHERE cliente_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'produtos', _ingestion_date, produto_id, count(*) FROM produtos
WHERE produto_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'pedidos', _ingestion_date, pedido_id, count(*) FROM pedidos
WHERE pedido_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'itens_pedido', _ingestion_date, item_id, count(*) FROM itens_pedido
WHERE item_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
