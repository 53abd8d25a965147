-- New customers and tracked-column changes per ingestion day.
WITH s AS ({customer_states}),
l AS (
  SELECT *, lag(_ingestion_date) OVER w AS pd, lag(nome) OVER w AS pn, lag(cidade) OVER w AS pc,
         lag(estado) OVER w AS pe, lag(segmento) OVER w AS ps, lag(email) OVER w AS pm
  FROM s WINDOW w AS (PARTITION BY cliente_id ORDER BY _ingestion_date)
), e AS (
  SELECT _ingestion_date AS d, 'new' AS ch FROM l WHERE pd IS NULL
  UNION ALL SELECT _ingestion_date, 'nome' FROM l WHERE pd IS NOT NULL AND nome IS DISTINCT FROM pn
  UNION ALL SELECT _ingestion_date, 'cidade' FROM l WHERE pd IS NOT NULL AND cidade IS DISTINCT FROM pc
  UNION ALL SELECT _ingestion_date, 'estado' FROM l WHERE pd IS NOT NULL AND estado IS DISTINCT FROM pe
  UNION ALL SELECT _ingestion_date, 'segmento' FROM l WHERE pd IS NOT NULL AND segmento IS DISTINCT FROM ps
  UNION ALL SELECT _ingestion_date, 'email' FROM l WHERE pd IS NOT NULL AND email IS DISTINCT FROM pm
)
SELECT d AS ingestion_date, ch AS change, count(*) AS customers FROM e GROUP BY ALL
