-- Current customer dimension: the open history version of every customer.
WITH s AS ({customer_states}),
l AS (
  SELECT *, lag(_ingestion_date) OVER w IS NULL
            OR nome IS DISTINCT FROM lag(nome) OVER w OR cidade IS DISTINCT FROM lag(cidade) OVER w
            OR estado IS DISTINCT FROM lag(estado) OVER w OR segmento IS DISTINCT FROM lag(segmento) OVER w
            OR email IS DISTINCT FROM lag(email) OVER w AS opens
  FROM s WINDOW w AS (PARTITION BY cliente_id ORDER BY _ingestion_date)
), v AS (
  SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY _ingestion_date DESC) AS k FROM l WHERE opens
)
SELECT cliente_id, nome, cpf, email, cidade, estado, segmento, data_cadastro,
       CAST(_ingestion_date AS TIMESTAMP) AS cliente_valido_desde
FROM v WHERE k = 1
