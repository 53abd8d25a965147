-- Staged order items, full refresh: newest raw row per item_id, typed.
SELECT * FROM ({staged_items})
