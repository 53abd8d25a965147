-- Staged items whose product or customer key has no parent.
WITH i AS ({staged_items})
SELECT item_id, 'produto' AS relation, produto_id AS missing_id FROM i
WHERE produto_id IS NOT NULL AND produto_id NOT IN (SELECT produto_id FROM produtos WHERE produto_id IS NOT NULL)
UNION ALL
SELECT item_id, 'cliente', cliente_id FROM i
WHERE cliente_id IS NOT NULL AND cliente_id NOT IN (SELECT cliente_id FROM clientes WHERE cliente_id IS NOT NULL)
