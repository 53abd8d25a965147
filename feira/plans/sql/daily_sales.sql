-- Daily sales mart restated in DuckDB SQL: an independent statement of the same result.
WITH items AS ({staged_items}),
prod_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY produto_id
    ORDER BY _ingestion_date DESC, nome_produto DESC NULLS LAST, categoria DESC NULLS LAST,
             preco_tabela DESC NULLS LAST, ativo DESC NULLS LAST,
             _ingestion_run_id DESC NULLS LAST) AS rn
  FROM produtos WHERE produto_id IS NOT NULL
), prod AS (
  SELECT produto_id,
         nullif(regexp_replace(categoria, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '') AS categoria
  FROM prod_ranked WHERE rn = 1
), cust_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cliente_id
    ORDER BY _ingestion_date DESC, data_cadastro DESC NULLS LAST, nome DESC NULLS LAST,
             cpf DESC NULLS LAST, email DESC NULLS LAST, cidade DESC NULLS LAST,
             estado DESC NULLS LAST, segmento DESC NULLS LAST,
             _ingestion_run_id DESC NULLS LAST) AS rn
  FROM clientes WHERE cliente_id IS NOT NULL
), cust AS (
  SELECT cliente_id,
         nullif(regexp_replace(segmento, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g'), '') AS segmento
  FROM cust_ranked WHERE rn = 1
), agg AS (
  SELECT CAST(i.data_item AS DATE) AS data,
         coalesce(p.categoria, 'sem_categoria') AS categoria,
         coalesce(c.segmento, 'nao_informado') AS segmento,
         count(DISTINCT i.produto_id) AS produtos_distintos,
         count(*) AS itens_vendidos,
         CAST(sum(i.quantidade) AS BIGINT) AS unidades_vendidas,
         sum(i.quantidade * i.valor_unitario) AS receita
  FROM items i
  LEFT JOIN prod p ON i.produto_id = p.produto_id
  LEFT JOIN cust c ON i.cliente_id = c.cliente_id
  GROUP BY ALL
)
SELECT data, categoria, segmento, produtos_distintos, itens_vendidos, unidades_vendidas,
       CAST(round(receita, 2) AS DECIMAL(38,2)) AS receita_total,
       CASE WHEN unidades_vendidas IS NOT NULL AND unidades_vendidas <> 0 THEN
         CAST(sign(receita) * sign(unidades_vendidas)
              * ((2 * abs(CAST(receita * 1000000000 AS HUGEINT)) + abs(unidades_vendidas) * 10000000)
                 // (2 * abs(unidades_vendidas) * 10000000)) AS DECIMAL(38,0)) / 100
       END::DECIMAL(38,2) AS ticket_medio_unidade
FROM agg
