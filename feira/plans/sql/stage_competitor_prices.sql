-- Staged competitor offers: priced rows, category trimmed, every repeat kept.
SELECT produto, loja, nullif(regexp_replace(categoria, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '') AS categoria,
       preco, estoque_status, _ingestion_date, _ingestion_run_id
FROM precos_concorrentes WHERE preco IS NOT NULL
