-- Late item rows per later load day and lateness band.
WITH t AS (
  SELECT item_id, _ingestion_date, regexp_replace(data_item, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g') AS s
  FROM itens_pedido WHERE _ingestion_date > (SELECT min(_ingestion_date) FROM itens_pedido)
), d AS (
  SELECT item_id, _ingestion_date,
         CAST(CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN try_cast(replace(s, 'T', ' ') AS TIMESTAMP) END AS DATE) AS item_day
  FROM t
), b AS (
  SELECT *, CASE WHEN _ingestion_date - item_day >= 31 THEN '31+'
                 WHEN _ingestion_date - item_day >= 8 THEN '8-30'
                 WHEN _ingestion_date - item_day >= 2 THEN '2-7' END AS band
  FROM d WHERE item_day IS NOT NULL
)
SELECT _ingestion_date AS ingestion_date, band, count(*) AS rows, count(DISTINCT item_id) AS items,
       min(item_day) AS earliest_item_day
FROM b WHERE band IS NOT NULL GROUP BY ALL
