-- Newest product rows whose list price text reads as no number.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY produto_id
    ORDER BY _ingestion_date DESC, nome_produto DESC NULLS LAST, categoria DESC NULLS LAST,
             preco_tabela DESC NULLS LAST, ativo DESC NULLS LAST,
             _ingestion_run_id DESC NULLS LAST) AS rn
  FROM produtos WHERE produto_id IS NOT NULL
)
SELECT produto_id, preco_tabela AS preco_tabela_raw FROM ranked
WHERE rn = 1 AND (CASE WHEN regexp_matches(preco_tabela, ',\d{2}$')
       THEN try_cast(replace(regexp_replace(preco_tabela, '[^0-9,]', '', 'g'), ',', '.') AS DECIMAL(38,9))
       ELSE try_cast(regexp_replace(preco_tabela, '[^0-9.]', '', 'g') AS DECIMAL(38,9)) END) IS NULL
