-- Load volume of raw items per ingestion day and run.
SELECT _ingestion_date AS ingestion_date, _ingestion_run_id AS run_id, count(*) AS rows,
       count(DISTINCT item_id) AS items, count(*) FILTER (WHERE item_id IS NULL) AS null_item_ids,
       count(*) FILTER (WHERE quantidade < 0 OR valor_unitario < 0) AS negative_rows
FROM itens_pedido GROUP BY 1, 2
