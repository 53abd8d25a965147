-- One row per calendar day: sales, the week's sales against the week before, orders and price gap.
WITH sales AS ({daily_sales}), orders AS ({daily_order_status}), gaps AS ({price_gap_by_day}),
known AS (SELECT data FROM sales UNION SELECT data FROM orders),
days AS (SELECT unnest(range(min(data)::TIMESTAMP, max(data)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS data FROM known),
daily AS (
  SELECT d.data, coalesce((SELECT sum(receita_total) FROM sales s WHERE s.data = d.data), 0) AS receita,
    coalesce((SELECT sum(total_pedidos) FROM orders o WHERE o.data = d.data), 0)::BIGINT AS pedidos,
    coalesce((SELECT sum(total_pedidos) FROM orders o WHERE o.data = d.data
              AND status IN ('cancelado', 'reembolsado')), 0)::BIGINT AS perdidos,
    (SELECT avg(gap_percentual) FROM gaps g WHERE g.ingestion_date = d.data) AS gap_precos
  FROM days d
), weekly AS (
  SELECT a.*, CASE WHEN a.data >= (SELECT min(data) FROM days) + 6 THEN
    (SELECT sum(b.receita) FROM daily b WHERE b.data BETWEEN a.data - 6 AND a.data) END AS receita_7d
  FROM daily a
)
SELECT a.data, a.receita::DECIMAL(38,2) AS receita, a.receita_7d::DECIMAL(38,2) AS receita_7d,
  (a.receita_7d - b.receita_7d)::DOUBLE / nullif(b.receita_7d, 0)::DOUBLE * 100 AS variacao_7d,
  a.pedidos, a.perdidos / nullif(a.pedidos, 0) AS perdidos_share, a.gap_precos
FROM weekly a LEFT JOIN weekly b ON b.data = a.data - 7
