-- Price changes of followed offers, with the first day of the old price's unbroken run.
WITH days AS (
  SELECT nullif(lower(regexp_replace(produto, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g')), '') AS produto,
         nullif(lower(regexp_replace(loja, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g')), '') AS loja,
         _ingestion_date AS d, min(preco) AS preco
  FROM ofertas_acompanhadas WHERE preco IS NOT NULL AND NOT isnan(preco) GROUP BY 1, 2, 3
), steps AS (
  SELECT *, lag(preco) OVER w AS old FROM days WINDOW w AS (PARTITION BY produto, loja ORDER BY d)
)
SELECT s.produto, s.loja, s.d AS ingestion_date, s.old AS preco_anterior, s.preco AS preco_novo,
  CASE WHEN s.old <> 0 THEN (s.preco - s.old) / s.old * 100 END AS variacao_percentual,
  (SELECT max(f.d) FROM steps f WHERE f.produto IS NOT DISTINCT FROM s.produto AND f.loja IS NOT DISTINCT FROM s.loja
   AND f.d < s.d AND (f.old IS NULL OR f.old <> f.preco)) AS anterior_desde
FROM steps s WHERE s.old <> s.preco
