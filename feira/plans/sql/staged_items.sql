-- Staged order items: newest raw row per item_id, typed.  DuckDB dialect; used as the
-- building block of the other mart cross-checks (included by name).
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY item_id
    ORDER BY _ingestion_date DESC, pedido_id DESC NULLS LAST, cliente_id DESC NULLS LAST,
             produto_id DESC NULLS LAST, data_item DESC NULLS LAST, quantidade DESC NULLS LAST,
             valor_unitario DESC NULLS LAST, _ingestion_run_id DESC NULLS LAST) AS rn
  FROM itens_pedido WHERE item_id IS NOT NULL
), trimmed AS (
  SELECT *, regexp_replace(data_item, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g') AS t
  FROM ranked WHERE rn = 1
)
SELECT item_id, pedido_id, cliente_id, produto_id,
       CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?')
            THEN try_cast(replace(t, 'T', ' ') AS TIMESTAMP) END AS data_item,
       quantidade, CAST(valor_unitario AS DECIMAL(38,9)) AS valor_unitario, _ingestion_date
FROM trimmed
