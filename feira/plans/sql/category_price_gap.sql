-- Category price gap: own mean list price against competitor mean price.
WITH p AS ({stage_products}),
own AS (SELECT categoria, avg(preco_tabela) AS o FROM p WHERE categoria IS NOT NULL GROUP BY 1),
comp AS (
  SELECT nullif(regexp_replace(categoria, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '') AS categoria, avg(preco) AS c
  FROM precos_concorrentes WHERE preco IS NOT NULL GROUP BY 1
)
SELECT coalesce(own.categoria, comp.categoria) AS categoria,
       CAST(own.o AS DOUBLE) AS preco_medio_interno, comp.c AS preco_medio_concorrencia,
       CASE WHEN comp.c <> 0 THEN round((CAST(own.o AS DOUBLE) - comp.c) / comp.c * 100, 2) END
         AS gap_percentual
FROM own FULL OUTER JOIN (SELECT * FROM comp WHERE categoria IS NOT NULL) comp
  ON own.categoria = comp.categoria
