-- Competitor prices beyond 20 times, or below a twentieth of, the median of their category.
WITH offers AS (
  SELECT produto, loja, preco, _ingestion_date AS ingestion_date,
    nullif(regexp_replace(categoria, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '') AS categoria
  FROM precos_concorrentes WHERE preco IS NOT NULL AND NOT isnan(preco)
), medians AS (SELECT categoria, median(preco) AS mediana FROM offers GROUP BY categoria)
SELECT produto, loja, o.categoria, preco, mediana, ingestion_date
FROM offers o JOIN medians m ON o.categoria IS NOT DISTINCT FROM m.categoria
WHERE preco > 20 * mediana OR preco < mediana / 20
