-- Items re-sent on a later day with another quantity, price or time: first and last rows.
WITH per_day AS (
  SELECT *, row_number() OVER (
    PARTITION BY item_id, _ingestion_date
    ORDER BY pedido_id DESC NULLS LAST, cliente_id DESC NULLS LAST, produto_id DESC NULLS LAST,
             data_item DESC NULLS LAST, quantidade DESC NULLS LAST, valor_unitario DESC NULLS LAST,
             _ingestion_run_id DESC NULLS LAST) AS rn
  FROM itens_pedido WHERE item_id IS NOT NULL
), d AS (SELECT * FROM per_day WHERE rn = 1),
f AS (SELECT item_id, min(_ingestion_date) AS fd, max(_ingestion_date) AS ld FROM d
      GROUP BY item_id HAVING min(_ingestion_date) < max(_ingestion_date))
SELECT f.item_id, fd AS first_day, ld AS last_day, b.quantidade AS quantidade_before,
       a.quantidade AS quantidade_after, b.valor_unitario AS valor_before, a.valor_unitario AS valor_after,
       b.data_item AS data_item_before, a.data_item AS data_item_after
FROM f JOIN d b ON b.item_id = f.item_id AND b._ingestion_date = f.fd
       JOIN d a ON a.item_id = f.item_id AND a._ingestion_date = f.ld
WHERE b.quantidade IS DISTINCT FROM a.quantidade OR b.valor_unitario IS DISTINCT FROM a.valor_unitario
   OR b.data_item IS DISTINCT FROM a.data_item
