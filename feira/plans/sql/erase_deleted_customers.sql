-- Raw customer rows, with personal data only of customers on the latest ingestion day.
WITH current AS (
  SELECT DISTINCT cliente_id AS id FROM clientes
  WHERE _ingestion_date = (SELECT max(_ingestion_date) FROM clientes) AND cliente_id IS NOT NULL
)
SELECT cliente_id, CASE WHEN id IS NOT NULL THEN nome END AS nome, CASE WHEN id IS NOT NULL THEN cpf END AS cpf,
  CASE WHEN id IS NOT NULL THEN email END AS email, CASE WHEN id IS NOT NULL THEN cidade END AS cidade,
  estado, data_cadastro, segmento, _ingestion_date, _ingestion_run_id
FROM clientes LEFT JOIN current ON id = cliente_id
