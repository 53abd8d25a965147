-- Type-2 history of list price and active flag.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY produto_id, _ingestion_date
    ORDER BY nome_produto DESC NULLS LAST, categoria DESC NULLS LAST, preco_tabela DESC NULLS LAST,
             ativo DESC NULLS LAST, _ingestion_run_id DESC NULLS LAST) AS rn
  FROM produtos WHERE produto_id IS NOT NULL
), s AS (
  SELECT produto_id, _ingestion_date,
    CASE WHEN regexp_matches(preco_tabela, ',\d{2}$')
         THEN try_cast(replace(regexp_replace(preco_tabela, '[^0-9,]', '', 'g'), ',', '.') AS DECIMAL(38,9))
         ELSE try_cast(regexp_replace(preco_tabela, '[^0-9.]', '', 'g') AS DECIMAL(38,9)) END AS preco_tabela,
    CASE WHEN lower(regexp_replace(ativo, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g')) IN ('1', 's', 'sim', 'true') THEN true
         WHEN lower(regexp_replace(ativo, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g')) IN ('0', 'n', 'nao', 'não', 'false') THEN false END AS ativo
  FROM ranked WHERE rn = 1
), l AS (
  SELECT *, lag(_ingestion_date) OVER w IS NULL OR preco_tabela IS DISTINCT FROM lag(preco_tabela) OVER w
            OR ativo IS DISTINCT FROM lag(ativo) OVER w AS opens
  FROM s WINDOW w AS (PARTITION BY produto_id ORDER BY _ingestion_date)
)
SELECT produto_id, preco_tabela, ativo, _ingestion_date AS valid_from,
       lead(_ingestion_date) OVER (PARTITION BY produto_id ORDER BY _ingestion_date) AS valid_to
FROM l WHERE opens
