-- Category price gap per competitor ingestion day.
WITH p AS ({stage_products}),
own AS (SELECT categoria, CAST(avg(preco_tabela) AS DOUBLE) AS o FROM p WHERE categoria IS NOT NULL GROUP BY 1),
comp AS (
  SELECT _ingestion_date AS ingestion_date, nullif(regexp_replace(categoria, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '') AS categoria,
         avg(preco) AS c, count(*) AS n
  FROM precos_concorrentes WHERE preco IS NOT NULL GROUP BY 1, 2
)
SELECT comp.ingestion_date, comp.categoria, own.o AS preco_medio_interno,
       comp.c AS preco_medio_concorrencia, comp.n AS ofertas,
       CASE WHEN comp.c <> 0 THEN round((own.o - comp.c) / comp.c * 100, 2) END AS gap_percentual
FROM comp LEFT JOIN own ON comp.categoria = own.categoria
WHERE comp.categoria IS NOT NULL
