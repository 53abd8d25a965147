-- Tax ids held by more than one staged customer.
WITH c AS ({stage_customers})
SELECT cpf, count(DISTINCT cliente_id) AS clientes_distintos
FROM c WHERE cpf IS NOT NULL GROUP BY cpf HAVING count(DISTINCT cliente_id) > 1
