-- Competitor price level per store and category.
SELECT loja, nullif(regexp_replace(categoria, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '') AS categoria,
       count(*) AS ofertas, avg(preco) AS preco_medio, min(preco) AS preco_min,
       max(preco) AS preco_max,
       count(*) FILTER (WHERE estoque_status = 'em_estoque') / count(*) AS em_estoque_share
FROM precos_concorrentes WHERE preco IS NOT NULL GROUP BY ALL
