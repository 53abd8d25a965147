-- One row per person: customer ids linked by tax id or email, with all their purchases.
WITH RECURSIVE customers AS ({stage_customers}), items AS ({staged_items}), keys AS (
  SELECT cliente_id, 'cpf:' || regexp_replace(cpf, '[^0-9]', '', 'g') AS k FROM customers
  WHERE length(regexp_replace(cpf, '[^0-9]', '', 'g')) = 11
  UNION SELECT cliente_id, 'email:' || email FROM customers WHERE email IS NOT NULL
), links AS (SELECT DISTINCT a.cliente_id AS a, b.cliente_id AS b FROM keys a JOIN keys b USING (k)),
reached(a, b) AS (
  SELECT cliente_id, cliente_id FROM customers
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), persons AS (SELECT a AS cliente_id, min(b) AS pessoa_id FROM reached GROUP BY a),
bought AS (
  SELECT pessoa_id, count(DISTINCT pedido_id) AS pedidos, count(*) AS itens,
    round(sum(quantidade * valor_unitario), 2)::DECIMAL(38,2) AS receita_total
  FROM items JOIN persons USING (cliente_id) GROUP BY pessoa_id
)
SELECT pessoa_id, list(cliente_id ORDER BY cliente_id) AS cliente_ids,
  arg_min(nome, cliente_id) FILTER (nome IS NOT NULL) AS nome, arg_min(email, cliente_id) FILTER (email IS NOT NULL) AS email,
  coalesce(any_value(pedidos), 0) AS pedidos, coalesce(any_value(itens), 0) AS itens, any_value(receita_total) AS receita_total
FROM persons JOIN customers USING (cliente_id) LEFT JOIN bought USING (pessoa_id) GROUP BY pessoa_id
