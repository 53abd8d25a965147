"""Declared schemas of the raw tables.

Raw sources are inferred nowhere: mixed-type fields (an API price that is sometimes a number
and sometimes text) broke inference in practice, so every reader passes one of these.
"""

from pyspark.sql import types as T

AUDIT_FIELDS = [
    T.StructField("_ingestion_date", T.DateType()),
    T.StructField("_ingestion_run_id", T.StringType()),
]


def _struct(ddl: list[tuple[str, T.DataType]], audit: bool = True) -> T.StructType:
    fields = [T.StructField(name, dtype) for name, dtype in ddl]
    return T.StructType(fields + (AUDIT_FIELDS if audit else []))


S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()

CLIENTES = _struct([("cliente_id", L), ("nome", S), ("cpf", S), ("email", S), ("cidade", S),
                    ("estado", S), ("data_cadastro", S), ("segmento", S)])
PRODUTOS = _struct([("produto_id", L), ("nome_produto", S), ("categoria", S),
                    ("preco_tabela", S), ("ativo", S)])
ITENS_PEDIDO = _struct([("item_id", L), ("pedido_id", L), ("cliente_id", L), ("produto_id", L),
                        ("data_item", S), ("quantidade", L), ("valor_unitario", D)])
PEDIDOS = _struct([("pedido_id", L), ("cliente_id", L), ("produto_id", L), ("quantidade", L),
                   ("valor_unitario", S), ("status", S), ("data_pedido", S), ("updated_at", S)])
PRECOS_CONCORRENTES = _struct([("produto", S), ("loja", S), ("categoria", S), ("preco", D),
                               ("estoque_status", S)])
PAGINAS_API = _struct([("page_id", L), ("run_id", S), ("page", I),
                       ("fetched_at", T.TimestampType()), ("http_status", I), ("body", S)],
                      audit=False)
PAGINAS_CONCORRENTES = _struct([("page_id", L), ("url", S), ("fetched_at", T.TimestampType()),
                                ("html", S)], audit=False)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "clientes": CLIENTES,
    "produtos": PRODUTOS,
    "itens_pedido": ITENS_PEDIDO,
    "pedidos": PEDIDOS,
    "precos_concorrentes": PRECOS_CONCORRENTES,
    "paginas_api": PAGINAS_API,
    "paginas_concorrentes": PAGINAS_CONCORRENTES,
    "paginas_api_dias": PAGINAS_API,
    "ofertas_acompanhadas": PRECOS_CONCORRENTES,
}

# Snapshot tables landed once per ingestion day, with audit columns.
DAILY_TABLES = ["clientes", "produtos", "itens_pedido", "pedidos", "precos_concorrentes"]

# The key of each keyed raw table.
RAW_KEYS = {"clientes": "cliente_id", "produtos": "produto_id", "pedidos": "pedido_id",
            "itens_pedido": "item_id"}

# The eight order fields of an API order object, with their landed types.
ORDER_FIELDS = ["pedido_id", "cliente_id", "produto_id", "quantidade", "valor_unitario",
                "status", "data_pedido", "updated_at"]
