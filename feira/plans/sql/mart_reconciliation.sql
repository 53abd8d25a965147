-- Staged items against the sales mart, per item day.
WITH i AS ({staged_items}),
s AS (SELECT CAST(data_item AS DATE) AS data, count(*) AS si, CAST(sum(quantidade) AS BIGINT) AS su,
             sum(quantidade * valor_unitario) AS sr FROM i GROUP BY 1),
m AS (SELECT data, CAST(sum(itens_vendidos) AS BIGINT) AS mi, CAST(sum(unidades_vendidas) AS BIGINT) AS mu
      FROM ({daily_sales}) GROUP BY 1)
SELECT coalesce(s.data, m.data) AS data, s.si AS staged_items, s.su AS staged_units,
       CAST(s.sr AS DECIMAL(38,9)) AS staged_revenue, m.mi AS mart_items, m.mu AS mart_units,
       s.si IS NOT DISTINCT FROM m.mi AND s.su IS NOT DISTINCT FROM m.mu AS balanced
FROM s FULL OUTER JOIN m ON s.data IS NOT DISTINCT FROM m.data
