"""Dimensions and the three published marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import fill_label, line_amount, round_money, safe_ratio
from feira.functions.money import decimal_ratio
from feira.plans import staging
from feira.sources import sinks
from feira.sources.raw import read_table

NO_CATEGORY = "sem_categoria"
NO_SEGMENT = "nao_informado"


def dim_products(stg_produtos: DataFrame) -> DataFrame:
    """Every staged product; inactive and unpriced products stay."""
    return stg_produtos.select("produto_id", "nome_produto", "categoria", "preco_tabela", "ativo")


def enrich_items(items: DataFrame, products: DataFrame, customers: DataFrame,
                 customer_attr: str = "segmento", customer_label: str = NO_SEGMENT) -> DataFrame:
    """Left-join staged items to product category and one customer attribute.

    Orphans survive with placeholder labels.  Both dimensions hold one row per key, so the
    joins never drop or multiply items.  The dimensions are tiny next to the items; with AQE
    Spark broadcasts them once their measured size is under the broadcast threshold and falls
    back to a shuffle join (with skew splitting of hot customers) above it.
    """
    cat = products.select("produto_id", F.col("categoria").alias("_categoria"))
    cust = customers.select("cliente_id", F.col(customer_attr).alias("_attr"))
    return (items.join(cat, "produto_id", "left").join(cust, "cliente_id", "left")
            .withColumn("categoria", fill_label("_categoria", NO_CATEGORY))
            .withColumn(customer_attr, fill_label("_attr", customer_label))
            .drop("_categoria", "_attr"))


def sales_aggregates(prefix_units: str = "unidades") -> list:
    return [F.sum("quantidade").alias(prefix_units),
            F.sum(line_amount("quantidade", "valor_unitario")).alias("_receita")]


def daily_sales(items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per item day, category and segment: distinct products, items, units, revenue, ticket."""
    enriched = enrich_items(items, products, customers)
    agg = (enriched.groupBy(F.to_date("data_item").alias("data"), "categoria", "segmento")
           .agg(F.count_distinct("produto_id").alias("produtos_distintos"),
                F.count(F.lit(1)).alias("itens_vendidos"),
                F.sum("quantidade").alias("unidades_vendidas"),
                F.sum(line_amount("quantidade", "valor_unitario")).alias("_receita")))
    return agg.select(
        "data", "categoria", "segmento", "produtos_distintos", "itens_vendidos",
        "unidades_vendidas",
        round_money("_receita").alias("receita_total"),
        decimal_ratio("_receita", "unidades_vendidas").alias("ticket_medio_unidade"),
    )


def daily_order_status(stg_pedidos: DataFrame) -> DataFrame:
    """Per order day and status: orders, units, revenue.  Undated orders are dropped."""
    dated = stg_pedidos.where(F.col("data_pedido").isNotNull())
    agg = (dated.groupBy(F.to_date("data_pedido").alias("data"), "status")
           .agg(F.count(F.lit(1)).alias("total_pedidos"),
                F.sum("quantidade").alias("unidades"),
                F.sum(line_amount("quantidade", "valor_unitario")).alias("_receita")))
    return agg.select("data", "status", "total_pedidos", "unidades",
                      round_money("_receita").alias("receita_total"))


def exact_mean(c: str) -> F.Column:
    """Mean of a decimal column as a double, divided at 18 places unless the sum is too large."""
    total, rows = F.sum(c), F.count(c).cast("decimal(19,0)")
    return F.coalesce(F.try_divide(total.try_cast("decimal(38,18)"), rows).cast("double"),
                      F.try_divide(total, rows).cast("double"))


def category_means(products: DataFrame) -> DataFrame:
    """Own mean list price per non-NULL category (exact decimal mean, then double)."""
    return (products.where(F.col("categoria").isNotNull())
            .groupBy("categoria")
            .agg(exact_mean("preco_tabela").alias("preco_medio_interno")))


def gap_percent(own: str, competitor: str) -> F.Column:
    """(own - competitor) / competitor x 100 to 2 places; NULL if a side is missing or 0."""
    return safe_ratio(F.col(own) - F.col(competitor), F.col(competitor), percent=True)


def category_price_gap(products: DataFrame, stg_precos: DataFrame) -> DataFrame:
    """Own against competitor mean price per category, aggregated before the join."""
    own = category_means(products)
    comp = (stg_precos.where(F.col("categoria").isNotNull())
            .groupBy("categoria").agg(F.avg("preco").alias("preco_medio_concorrencia")))
    return (own.join(comp, "categoria", "full")
            .select("categoria", "preco_medio_interno", "preco_medio_concorrencia",
                    gap_percent("preco_medio_interno", "preco_medio_concorrencia")
                    .alias("gap_percentual")))


# -- jobs: each replaces its published table -----------------------------------------------


def daily_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = staging.stage_items(read_table(spark, tables_dir, "itens_pedido"))
    products = dim_products(staging.stage_products(read_table(spark, tables_dir, "produtos")))
    customers = staging.stage_customers(read_table(spark, tables_dir, "clientes"))
    return sinks.publish(daily_sales(items, products, customers), "fct_vendas_diarias")


def daily_order_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    status = daily_order_status(staging.stage_orders(read_table(spark, tables_dir, "pedidos")))
    return sinks.publish(status, "mart_pedidos_status_diario")


def category_price_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = staging.stage_products(read_table(spark, tables_dir, "produtos"))
    offers = staging.stage_competitor_prices(read_table(spark, tables_dir, "precos_concorrentes"))
    return sinks.publish(category_price_gap(products, offers), "mart_gap_precos_categoria")


def dim_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = dim_products(staging.stage_products(read_table(spark, tables_dir, "produtos")))
    return sinks.publish(products, "dim_produtos")
