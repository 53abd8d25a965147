-- The rows of the latest ingestion day of the raw items.
SELECT * FROM itens_pedido WHERE _ingestion_date = (SELECT max(_ingestion_date) FROM itens_pedido)
