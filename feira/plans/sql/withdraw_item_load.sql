-- Staged order items built from all ingestion days but the second latest.
WITH itens_pedido AS (
  SELECT * FROM main.itens_pedido WHERE _ingestion_date IS DISTINCT FROM (
    SELECT DISTINCT _ingestion_date FROM main.itens_pedido ORDER BY 1 DESC LIMIT 1 OFFSET 1)
)
SELECT * FROM ({staged_items})
