-- Monthly items and revenue by the customer's segment at the sale and by the current one.
WITH items AS ({staged_items}), states AS ({customer_states}), changed AS (
  SELECT *, lag(_ingestion_date) OVER w IS NULL
    OR (nome, cidade, estado, segmento, email) IS DISTINCT FROM
       (lag(nome) OVER w, lag(cidade) OVER w, lag(estado) OVER w, lag(segmento) OVER w, lag(email) OVER w) AS opens
  FROM states WINDOW w AS (PARTITION BY cliente_id ORDER BY _ingestion_date)
), versions AS (
  SELECT cliente_id, segmento, _ingestion_date::TIMESTAMP AS valid_from,
    lead(_ingestion_date) OVER v::TIMESTAMP AS valid_to, row_number() OVER v AS number
  FROM changed WHERE opens WINDOW v AS (PARTITION BY cliente_id ORDER BY _ingestion_date)
), placed AS (
  SELECT i.*, s.segmento AS at_sale, c.segmento AS now
  FROM items i
  LEFT JOIN versions c ON c.cliente_id = i.cliente_id AND c.valid_to IS NULL
  LEFT JOIN versions s ON s.cliente_id = i.cliente_id AND CASE WHEN data_item IS NULL THEN s.valid_to IS NULL
    ELSE (s.valid_from <= data_item OR s.number = 1) AND (data_item < s.valid_to OR s.valid_to IS NULL) END
)
SELECT date_trunc('month', data_item)::DATE AS month, coalesce(at_sale, 'nao_informado') AS segmento_na_venda,
  coalesce(now, 'nao_informado') AS segmento_atual, count(*) AS itens,
  round(sum(quantidade * valor_unitario), 2)::DECIMAL(38,2) AS receita_total
FROM placed GROUP BY 1, 2, 3
