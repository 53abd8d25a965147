-- Every distinct raw price text with its three readings.
WITH t AS (
  SELECT preco_tabela AS x FROM produtos WHERE preco_tabela IS NOT NULL
  UNION SELECT valor_unitario FROM pedidos WHERE valor_unitario IS NOT NULL
), r AS (
  SELECT x,
    try_cast(regexp_replace(x, '[^0-9.]', '', 'g') AS DECIMAL(38,9)) AS s,
    CASE WHEN regexp_matches(x, ',\d{2}$')
         THEN try_cast(replace(regexp_replace(x, '[^0-9,]', '', 'g'), ',', '.') AS DECIMAL(38,9))
         ELSE try_cast(regexp_replace(x, '[^0-9.]', '', 'g') AS DECIMAL(38,9)) END AS l,
    regexp_extract(x, '\d{1,3}(?:[.,]\d{3})*[.,]\d{2}') AS m
  FROM t
), p AS (
  SELECT x, s, l,
    CASE WHEN m = '' THEN NULL
         WHEN contains(m, '.') AND contains(m, ',') THEN try_cast(replace(replace(m, '.', ''), ',', '.') AS DECIMAL(38,9))
         WHEN contains(m, ',') THEN try_cast(replace(m, ',', '.') AS DECIMAL(38,9))
         ELSE try_cast(m AS DECIMAL(38,9)) END AS pg
  FROM r
)
SELECT x AS price_text, s AS strip_reading, l AS locale_reading, pg AS page_reading,
       NOT (s IS NOT DISTINCT FROM l AND l IS NOT DISTINCT FROM pg) AS disagree
FROM p
