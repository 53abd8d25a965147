-- Rows delivered more than once per table and ingestion day (all columns equal, NULL = NULL).
WITH g AS (
  SELECT 'clientes' AS t, _ingestion_date AS d, count(*) AS c FROM clientes
  GROUP BY cliente_id, nome, cpf, email, cidade, estado, data_cadastro, segmento, _ingestion_date, _ingestion_run_id
  UNION ALL
  SELECT 'produtos', _ingestion_date, count(*) FROM produtos
  GROUP BY produto_id, nome_produto, categoria, preco_tabela, ativo, _ingestion_date, _ingestion_run_id
  UNION ALL
  SELECT 'itens_pedido', _ingestion_date, count(*) FROM itens_pedido
  GROUP BY item_id, pedido_id, cliente_id, produto_id, data_item, quantidade, valor_unitario, _ingestion_date, _ingestion_run_id
  UNION ALL
  SELECT 'pedidos', _ingestion_date, count(*) FROM pedidos
  GROUP BY pedido_id, cliente_id, produto_id, quantidade, valor_unitario, status, data_pedido, updated_at, _ingestion_date, _ingestion_run_id
  UNION ALL
  SELECT 'precos_concorrentes', _ingestion_date, count(*) FROM precos_concorrentes
  GROUP BY produto, loja, categoria, preco, estoque_status, _ingestion_date, _ingestion_run_id
)
SELECT t AS table_name, d AS ingestion_date, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE c > 1) AS duplicated_groups, CAST(sum(c) - count(*) AS BIGINT) AS extra_copies
FROM g GROUP BY t, d
