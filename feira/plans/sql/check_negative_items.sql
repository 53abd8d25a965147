-- Staged items with a negative quantity or unit price.
WITH i AS ({staged_items})
SELECT item_id, quantidade, valor_unitario FROM i WHERE quantidade < 0 OR valor_unitario < 0
