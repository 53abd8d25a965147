-- Staged customer values per customer and ingestion day where the customer has rows.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cliente_id, _ingestion_date
    ORDER BY data_cadastro DESC NULLS LAST, nome DESC NULLS LAST, cpf DESC NULLS LAST,
             email DESC NULLS LAST, cidade DESC NULLS LAST, estado DESC NULLS LAST,
             segmento DESC NULLS LAST, _ingestion_run_id DESC NULLS LAST) AS rn
  FROM clientes WHERE cliente_id IS NOT NULL
)
SELECT cliente_id, _ingestion_date,
  nullif(regexp_replace(nome, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '') AS nome,
  nullif(regexp_replace(cpf, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '') AS cpf,
  lower(nullif(regexp_replace(email, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '')) AS email,
  nullif(regexp_replace(cidade, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '') AS cidade,
  upper(nullif(regexp_replace(estado, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '')) AS estado,
  CASE WHEN regexp_full_match(regexp_replace(data_cadastro, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '\d{4}-\d{2}-\d{2}')
       THEN try_cast(regexp_replace(data_cadastro, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g') AS DATE) END AS data_cadastro,
  coalesce(nullif(regexp_replace(segmento, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), ''), 'nao_informado') AS segmento
FROM ranked WHERE rn = 1
