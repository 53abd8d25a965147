-- Inserts, updates and deletes between consecutive daily snapshots of three tables.
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY cliente_id, _ingestion_date ORDER BY data_cadastro DESC NULLS LAST,
    nome DESC NULLS LAST, cpf DESC NULLS LAST, email DESC NULLS LAST, cidade DESC NULLS LAST,
    estado DESC NULLS LAST, segmento DESC NULLS LAST) AS rn FROM clientes WHERE cliente_id IS NOT NULL
), p AS (
  SELECT *, row_number() OVER (PARTITION BY produto_id, _ingestion_date ORDER BY nome_produto DESC NULLS LAST,
    categoria DESC NULLS LAST, preco_tabela DESC NULLS LAST, ativo DESC NULLS LAST) AS rn
  FROM produtos WHERE produto_id IS NOT NULL
), o AS (
  SELECT *, row_number() OVER (PARTITION BY pedido_id, _ingestion_date ORDER BY updated_at DESC NULLS LAST,
    cliente_id DESC NULLS LAST, produto_id DESC NULLS LAST, quantidade DESC NULLS LAST,
    valor_unitario DESC NULLS LAST, status DESC NULLS LAST, data_pedido DESC NULLS LAST) AS rn
  FROM pedidos WHERE pedido_id IS NOT NULL
), states AS (
  SELECT 'clientes' AS t, cliente_id AS k, _ingestion_date AS d,
    [nome, cpf, email, cidade, estado, data_cadastro, segmento] AS v FROM c WHERE rn = 1
  UNION ALL
  SELECT 'produtos', produto_id, _ingestion_date, [nome_produto, categoria, preco_tabela, ativo] FROM p WHERE rn = 1
  UNION ALL
  SELECT 'pedidos', pedido_id, _ingestion_date, [cliente_id::VARCHAR, produto_id::VARCHAR, quantidade::VARCHAR,
    valor_unitario, status, data_pedido, updated_at] FROM o WHERE rn = 1
), names AS (
  SELECT 'clientes' AS t, ['nome', 'cpf', 'email', 'cidade', 'estado', 'data_cadastro', 'segmento'] AS n
  UNION ALL SELECT 'produtos', ['nome_produto', 'categoria', 'preco_tabela', 'ativo']
  UNION ALL SELECT 'pedidos', ['cliente_id', 'produto_id', 'quantidade', 'valor_unitario', 'status', 'data_pedido',
    'updated_at']
), days AS (
  SELECT t, d, lag(d) OVER (PARTITION BY t ORDER BY d) AS before FROM (
    SELECT DISTINCT 'clientes' AS t, _ingestion_date AS d FROM clientes
    UNION SELECT DISTINCT 'produtos', _ingestion_date FROM produtos
    UNION SELECT DISTINCT 'pedidos', _ingestion_date FROM pedidos)
), steps AS (
  SELECT s.t, y.d, s.k, s.v AS new, NULL AS old FROM states s JOIN days y ON s.t = y.t AND s.d = y.d WHERE before IS NOT NULL
  UNION ALL
  SELECT s.t, y.d, s.k, NULL, s.v FROM states s JOIN days y ON s.t = y.t AND s.d = y.before
), paired AS (
  SELECT t, d, k, any_value(new) AS new, any_value(old) AS old FROM steps GROUP BY t, d, k
)
SELECT t AS table_name, d AS ingestion_date, k AS key_value,
  CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change,
  CASE WHEN old IS NOT NULL AND new IS NOT NULL
       THEN list_filter(n, lambda x, i: new[i] IS DISTINCT FROM old[i]) END AS changed_columns
FROM paired JOIN names USING (t)
WHERE old IS NULL OR new IS NULL OR new IS DISTINCT FROM old
