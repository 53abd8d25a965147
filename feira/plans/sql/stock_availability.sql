-- Offers in stock, out of stock and without status per day and category.
SELECT _ingestion_date AS ingestion_date,
       nullif(regexp_replace(categoria, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '') AS categoria, count(*) AS ofertas,
       count(*) FILTER (WHERE estoque_status = 'em_estoque') AS em_estoque,
       count(*) FILTER (WHERE estoque_status = 'indisponivel') AS indisponivel,
       count(*) FILTER (WHERE estoque_status IS NULL OR estoque_status NOT IN ('em_estoque', 'indisponivel')) AS sem_status
FROM precos_concorrentes GROUP BY ALL
