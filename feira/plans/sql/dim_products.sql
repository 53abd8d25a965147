-- Product dimension: every staged product, inactive ones included.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY produto_id
    ORDER BY _ingestion_date DESC, nome_produto DESC NULLS LAST, categoria DESC NULLS LAST,
             preco_tabela DESC NULLS LAST, ativo DESC NULLS LAST,
             _ingestion_run_id DESC NULLS LAST) AS rn
  FROM produtos WHERE produto_id IS NOT NULL
)
SELECT produto_id,
  nullif(regexp_replace(nome_produto, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '') AS nome_produto,
  nullif(regexp_replace(categoria, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '') AS categoria,
  CASE WHEN regexp_matches(preco_tabela, ',\d{2}$')
       THEN try_cast(replace(regexp_replace(preco_tabela, '[^0-9,]', '', 'g'), ',', '.') AS DECIMAL(38,9))
       ELSE try_cast(regexp_replace(preco_tabela, '[^0-9.]', '', 'g') AS DECIMAL(38,9)) END AS preco_tabela,
  CASE WHEN lower(regexp_replace(ativo, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g')) IN ('1', 's', 'sim', 'true') THEN true
       WHEN lower(regexp_replace(ativo, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g')) IN ('0', 'n', 'nao', 'não', 'false') THEN false
  END AS ativo
FROM ranked WHERE rn = 1
