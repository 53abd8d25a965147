-- Staged order statuses outside the accepted list.
WITH o AS ({stage_orders})
SELECT status, count(*) AS n FROM o
WHERE status IS NOT NULL AND status NOT IN ('pago', 'pendente', 'cancelado', 'reembolsado')
GROUP BY status
