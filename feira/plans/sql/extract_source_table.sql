-- A whole-table extract returns the source rows as they are.
SELECT * FROM itens_pedido
