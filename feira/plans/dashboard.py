"""Figures for the sales dashboard: the daily feed, and what drove each month's change in revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions import line_amount
from feira.plans import marts, staging
from feira.plans.analytics import item_categories, month_of, price_gap_by_day
from feira.sources import sinks
from feira.sources.raw import read_table

#: Orders with these states bring no revenue.
LOST_STATUS = ("cancelado", "reembolsado")


def dashboard_feed(sales: DataFrame, orders: DataFrame, gaps: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last day with sales or orders.

    The marts are reduced to one row per day before days without any are filled in and the weekly
    sums are taken, so the only unpartitioned windows run over the calendar.
    """
    nothing = F.lit(None).cast("bigint")
    per_day = (sales.select("data", "receita_total", nothing.alias("pedidos"), nothing.alias("perdidos"))
               .unionByName(orders.select(
                   "data", F.lit(None).cast("decimal(38,2)").alias("receita_total"), F.col("total_pedidos").alias("pedidos"),
                   F.when(F.col("status").isin(*LOST_STATUS), F.col("total_pedidos")).alias("perdidos")))
               .where("data is not null")
               .groupBy("data").agg(F.sum("receita_total").cast("decimal(38,2)").alias("receita"),
                                    F.sum("pedidos").alias("pedidos"), F.sum("perdidos").alias("perdidos")))
    calendar = Window.partitionBy().orderBy("data")
    until = F.coalesce(F.date_sub(F.lead("data").over(calendar), 1), F.col("data"))
    found = per_day.withColumn("_until", until).withColumn("_day", F.explode(F.sequence("data", "_until")))

    def on_the_day(column: str, kind: str) -> F.Column:
        return F.when(F.col("_day") == F.col("data"), F.coalesce(column, F.lit(0))).otherwise(0).cast(kind).alias(column)

    days = found.select(on_the_day("receita", "decimal(38,2)"), on_the_day("pedidos", "bigint"),
                        on_the_day("perdidos", "bigint"), F.col("_day").alias("data"))
    week = F.sum("receita").over(calendar.rowsBetween(-6, 0)).cast("decimal(38,2)")
    weekly = days.withColumn("receita_7d", F.when(F.row_number().over(calendar) >= 7, week)) \
        .withColumn("_before", F.lag("receita_7d", 7).over(calendar))
    change = F.try_divide((F.col("receita_7d") - F.col("_before")).cast("double"), F.col("_before").cast("double")) * 100
    gap = gaps.groupBy(F.col("ingestion_date").alias("data")).agg(F.avg("gap_percentual").alias("gap_precos"))
    return weekly.join(gap, "data", "left").select(
        "data", "receita", "receita_7d", change.alias("variacao_7d"), "pedidos",
        F.try_divide("perdidos", "pedidos").alias("perdidos_share"), "gap_precos")


def revenue_change_drivers(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each month's change in revenue per category, split into volume, price and assortment.

    A product sold in both months changed by volume (its units, at the old mean price) and by price;
    one sold in only one of them changed the assortment.  The three add up to the change.

    Every product and month is counted once for itself and once as the month before the next, so
    months are compared by an aggregation, not by a join of the sales with themselves.
    """
    sold = (items.where("data_item is not null and produto_id is not null and quantidade is not null "
                        "and valor_unitario is not null")
            .groupBy("produto_id", month_of("data_item").alias("month"))
            .agg(F.sum("quantidade").alias("units"), F.sum(line_amount("quantidade", "valor_unitario")).alias("amount")))
    nothing = F.lit(None)
    sides = F.array(
        F.struct("month", F.col("units").alias("u1"), F.col("amount").alias("r1"),
                 nothing.cast("bigint").alias("u0"), nothing.cast("decimal(38,9)").alias("r0")),
        F.struct(F.add_months("month", 1).alias("month"), nothing.cast("bigint").alias("u1"),
                 nothing.cast("decimal(38,9)").alias("r1"), F.col("units").alias("u0"), F.col("amount").alias("r0")))
    compared = (sold.select("produto_id", F.explode(sides).alias("s")).groupBy("produto_id", "s.month")
                .agg(F.max("s.r1").isNotNull().alias("_now"),
                     *[F.coalesce(F.max(f"s.{c}"), F.lit(0)).cast("double").alias(c) for c in ("u1", "r1", "u0", "r0")]))
    stayed = (F.col("u0") > 0) & (F.col("u1") > 0)
    old_price = F.try_divide("r0", "u0")
    effects = item_categories(compared, products).select(
        "month", "categoria", "_now", "r1", "r0",
        F.when(stayed, (F.col("u1") - F.col("u0")) * old_price).otherwise(0.0).alias("volume"),
        F.when(stayed, F.col("r1") - F.col("u1") * old_price).otherwise(0.0).alias("preco"),
        F.when(stayed, 0.0).otherwise(F.col("r1") - F.col("r0")).alias("sortimento"))
    per_month = effects.groupBy("month", "categoria").agg(
        F.sum("r1").alias("receita"), F.sum("r0").alias("receita_anterior"), F.sum("volume").alias("efeito_volume"),
        F.sum("preco").alias("efeito_preco"), F.sum("sortimento").alias("efeito_sortimento"),
        F.max(F.when(F.col("_now"), F.col("month"))).alias("_sold_in"))
    # The first month has none before it, and nothing is known yet of the one after the last.
    everything = Window.partitionBy()
    return per_month.withColumn("_first", F.min("_sold_in").over(everything)) \
        .withColumn("_last", F.max("_sold_in").over(everything)) \
        .where("month > _first and month <= _last").drop("_sold_in", "_first", "_last")


# -- jobs ---------------------------------------------------------------------------------


def dashboard_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the published dashboard feed."""
    products = staging.stage_products(read_table(spark, tables_dir, "produtos"))
    sales = marts.daily_sales(staging.stage_items(read_table(spark, tables_dir, "itens_pedido")), products,
                              staging.stage_customers(read_table(spark, tables_dir, "clientes")))
    orders = marts.daily_order_status(staging.stage_orders(read_table(spark, tables_dir, "pedidos")))
    gaps = price_gap_by_day(products, read_table(spark, tables_dir, "precos_concorrentes"))
    return sinks.publish(dashboard_feed(sales, orders, gaps), "painel_diario")


def revenue_change_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_change_drivers(staging.stage_items(read_table(spark, tables_dir, "itens_pedido")),
                                  staging.stage_products(read_table(spark, tables_dir, "produtos")))
