-- Staged customers: newest row per cliente_id, cleaned and typed.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cliente_id
    ORDER BY _ingestion_date DESC, data_cadastro DESC NULLS LAST, nome DESC NULLS LAST,
             cpf DESC NULLS LAST, email DESC NULLS LAST, cidade DESC NULLS LAST,
             estado DESC NULLS LAST, segmento DESC NULLS LAST,
             _ingestion_run_id DESC NULLS LAST) AS rn
  FROM clientes WHERE cliente_id IS NOT NULL
), t AS (
  SELECT cliente_id,
    nullif(regexp_replace(nome, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '') AS nome,
    nullif(regexp_replace(cpf, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '') AS cpf,
    lower(nullif(regexp_replace(email, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '')) AS email,
    nullif(regexp_replace(cidade, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '') AS cidade,
    upper(nullif(regexp_replace(estado, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '')) AS estado,
    regexp_replace(data_cadastro, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g') AS dc,
    nullif(regexp_replace(segmento, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '') AS segmento
  FROM ranked WHERE rn = 1
)
SELECT cliente_id, nome, cpf, email, cidade, estado,
  CASE WHEN regexp_full_match(dc, '\d{4}-\d{2}-\d{2}') THEN try_cast(dc AS DATE) END AS data_cadastro,
  coalesce(segmento, 'nao_informado') AS segmento
FROM t
