"""Sales and competitor analytics over the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions import clean_text, fill_label, line_amount, round_money
from feira.operators.dedup import dedup_latest
from feira.plans import history, marts, staging
from feira.plans.marts import NO_CATEGORY, NO_SEGMENT, category_means, gap_percent
from feira.sources.raw import read_table


def month_of(ts: str) -> F.Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(F.to_date(ts), "month")


def revenue(col: str = "_receita") -> F.Column:
    return round_money(col)


def item_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    cat = products.select("produto_id", F.col("categoria").alias("_categoria"))
    return (items.join(cat, "produto_id", "left")
            .withColumn("categoria", fill_label("_categoria", NO_CATEGORY)).drop("_categoria"))


def item_states(items: DataFrame, customers: DataFrame) -> DataFrame:
    est = customers.select("cliente_id", F.col("estado").alias("_estado"))
    return (items.join(est, "cliente_id", "left")
            .withColumn("estado", fill_label("_estado", NO_SEGMENT)).drop("_estado"))


def daily_sales_by_state(items: DataFrame, customers: DataFrame) -> DataFrame:
    return (item_states(items, customers)
            .groupBy(F.to_date("data_item").alias("data"), "estado")
            .agg(F.count(F.lit(1)).alias("itens"), F.sum("quantidade").alias("unidades"),
                 F.sum(line_amount("quantidade", "valor_unitario")).alias("_receita"),
                 F.count_distinct("cliente_id").alias("clientes_distintos"))
            .select("data", "estado", "itens", "unidades", revenue().alias("receita_total"),
                    "clientes_distintos"))


def monthly_category_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    return (item_categories(items, products)
            .groupBy(month_of("data_item").alias("month"), "categoria")
            .agg(F.count_distinct("produto_id").alias("produtos_distintos"),
                 F.count(F.lit(1)).alias("itens"), F.sum("quantidade").alias("unidades"),
                 F.sum(line_amount("quantidade", "valor_unitario")).alias("_receita"))
            .select("month", "categoria", "produtos_distintos", "itens", "unidades",
                    revenue().alias("receita_total")))


def customer_purchase_summary(items: DataFrame) -> DataFrame:
    """Per customer key: first and last purchase day, orders, items, units, revenue.

    Orders are counted in two steps (per order, then per customer) so that every stage
    combines map-side: the largest account becomes a handful of partial rows per task.
    """
    per_order = (items.where(F.col("cliente_id").isNotNull())
                 .groupBy("cliente_id", "pedido_id")
                 .agg(F.min(F.to_date("data_item")).alias("first"),
                      F.max(F.to_date("data_item")).alias("last"),
                      F.count(F.lit(1)).alias("itens"), F.sum("quantidade").alias("unidades"),
                      F.sum(line_amount("quantidade", "valor_unitario")).alias("_receita")))
    return (per_order.groupBy("cliente_id")
            .agg(F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"),
                 F.count("pedido_id").alias("pedidos"), F.sum("itens").alias("itens"),
                 F.sum("unidades").alias("unidades"), F.sum("_receita").alias("_receita"))
            .select("cliente_id", "first_purchase", "last_purchase", "pedidos", "itens",
                    "unidades", revenue().alias("receita_total")))


def top_products_by_category(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products by revenue per category.

    ``row_number() <= k`` lets Spark insert a partial window-group limit before the shuffle,
    so each map task sends at most k products per category.
    """
    per_product = (items.where(F.col("produto_id").isNotNull()).groupBy("produto_id")
                   .agg(F.sum(line_amount("quantidade", "valor_unitario")).alias("_receita"),
                        F.sum("quantidade").alias("unidades"))
                   .where(F.col("_receita").isNotNull()))
    ranked = item_categories(per_product, products).withColumn(
        "rank", F.row_number().over(Window.partitionBy("categoria")
                                    .orderBy(F.desc("_receita"), F.asc("produto_id"))))
    return (ranked.where(F.col("rank") <= k)
            .select("categoria", F.col("rank").cast("int").alias("rank"), "produto_id",
                    revenue().alias("receita_total"), "unidades"))


def price_gap_by_day(products: DataFrame, precos: DataFrame) -> DataFrame:
    own = category_means(products)
    comp = (precos.where(F.col("preco").isNotNull())
            .withColumn("categoria", clean_text("categoria")).where(F.col("categoria").isNotNull())
            .groupBy(F.col("_ingestion_date").alias("ingestion_date"), "categoria")
            .agg(F.avg("preco").alias("preco_medio_concorrencia"), F.count(F.lit(1)).alias("ofertas")))
    return (comp.join(own, "categoria", "left")
            .select("ingestion_date", "categoria", "preco_medio_interno", "preco_medio_concorrencia",
                    "ofertas", gap_percent("preco_medio_interno", "preco_medio_concorrencia")
                    .alias("gap_percentual")))


def competitor_store_prices(precos: DataFrame) -> DataFrame:
    return (precos.where(F.col("preco").isNotNull())
            .withColumn("categoria", clean_text("categoria"))
            .groupBy("loja", "categoria")
            .agg(F.count(F.lit(1)).alias("ofertas"), F.avg("preco").alias("preco_medio"),
                 F.min("preco").alias("preco_min"), F.max("preco").alias("preco_max"),
                 F.count_if(F.col("estoque_status") == "em_estoque").alias("_em"))
            .select("loja", "categoria", "ofertas", "preco_medio", "preco_min", "preco_max",
                    (F.col("_em") / F.col("ofertas")).alias("em_estoque_share")))


def stock_availability(precos: DataFrame) -> DataFrame:
    status = F.col("estoque_status")
    return (precos.withColumn("categoria", clean_text("categoria"))
            .groupBy(F.col("_ingestion_date").alias("ingestion_date"), "categoria")
            .agg(F.count(F.lit(1)).alias("ofertas"),
                 F.count_if(status == "em_estoque").alias("em_estoque"),
                 F.count_if(status == "indisponivel").alias("indisponivel"))
            .withColumn("sem_status", F.col("ofertas") - F.col("em_estoque") - F.col("indisponivel")))


def order_status_transitions(pedidos: DataFrame) -> DataFrame:
    """Orders by (previous status, status) between consecutive ingestion days."""
    daily = dedup_latest(pedidos, ["pedido_id", "_ingestion_date"], ["updated_at"]).select(
        "pedido_id", F.col("_ingestion_date").alias("day"), clean_text("status", "lower").alias("status"))
    # One row per ingestion day: bounded by the calendar, so it is broadcast.
    days = (pedidos.select(F.col("_ingestion_date").alias("day")).distinct()
            .withColumn("prev_day", F.lag("day").over(Window.orderBy("day"))))
    w = Window.partitionBy("pedido_id").orderBy("day")
    seen = daily.select("pedido_id", "day", "status", F.lag("day").over(w).alias("last_day"),
                        F.lag("status").over(w).alias("last_status"))
    moved = (seen.join(F.broadcast(days), "day").where(F.col("prev_day").isNotNull())
             .select(F.col("day").alias("ingestion_date"),
                     F.when(F.col("last_day") == F.col("prev_day"), F.col("last_status"))
                     .when(F.lit(True), F.lit("novo")).alias("from_status"),
                     F.col("status").alias("to_status")))
    return (moved.where(~F.col("from_status").eqNullSafe(F.col("to_status")))
            .groupBy("ingestion_date", "from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("pedidos")))


def _known(parent: DataFrame, key: str) -> DataFrame:
    return (parent.select(key).where(F.col(key).isNotNull()).distinct()
            .withColumn(f"_known_{key}", F.lit(True)))


def orphan_item_revenue(items: DataFrame, produtos: DataFrame, clientes: DataFrame) -> DataFrame:
    flagged = (items.join(_known(produtos, "produto_id"), "produto_id", "left")
               .join(_known(clientes, "cliente_id"), "cliente_id", "left"))
    kinds = F.array_compact(F.array(
        F.when(F.col("_known_produto_id").isNull(), F.lit("produto")),
        F.when(F.col("_known_cliente_id").isNull(), F.lit("cliente"))))
    return (flagged.select(month_of("data_item").alias("month"), F.explode(kinds).alias("kind"),
                           line_amount("quantidade", "valor_unitario").alias("_amount"))
            .groupBy("month", "kind")
            .agg(F.count(F.lit(1)).alias("items"), F.sum("_amount").alias("_receita"))
            .select("month", "kind", "items", revenue().alias("revenue")))


def mart_reconciliation(items: DataFrame, daily_sales: DataFrame) -> DataFrame:
    staged = (items.groupBy(F.to_date("data_item").alias("data"))
              .agg(F.count(F.lit(1)).alias("staged_items"), F.sum("quantidade").alias("staged_units"),
                   F.sum(line_amount("quantidade", "valor_unitario")).alias("staged_revenue")))
    mart = (daily_sales.groupBy(F.col("data").alias("mart_data"))
            .agg(F.sum("itens_vendidos").alias("mart_items"), F.sum("unidades_vendidas").alias("mart_units")))
    joined = staged.join(mart, staged["data"].eqNullSafe(mart["mart_data"]), "full")
    return joined.select(
        F.coalesce("data", "mart_data").alias("data"), "staged_items", "staged_units",
        F.col("staged_revenue").cast("decimal(38,9)").alias("staged_revenue"), "mart_items", "mart_units",
        (F.col("staged_items").eqNullSafe(F.col("mart_items"))
         & F.col("staged_units").eqNullSafe(F.col("mart_units"))).alias("balanced"))


def revenue_as_of_day(itens: DataFrame) -> DataFrame:
    """Monthly revenue as the staged items stood after each ingestion day's merge.

    Each version of an item (its newest row on one ingestion day) is in effect from its day
    until the item's next version.  Versions become +/- deltas per (day, month), a running sum
    per month gives the figures on the days with a change, and each figure is carried forward
    over the following ingestion days until the month's next change.
    """
    versions = staging.type_items(dedup_latest(itens, ["item_id", "_ingestion_date"]))
    w = Window.partitionBy("item_id").orderBy("_ingestion_date")
    versions = versions.select(
        "_ingestion_date", F.lead("_ingestion_date").over(w).alias("_until"),
        month_of("data_item").alias("month"), "quantidade",
        line_amount("quantidade", "valor_unitario").alias("amount"))
    def delta(day, sign):
        return F.struct(day.alias("day"), F.lit(sign).alias("d_items"),
                        (F.col("quantidade") * sign).alias("d_units"),
                        (F.col("amount") if sign > 0 else -F.col("amount")).alias("d_amount"),
                        (F.col("quantidade").isNotNull().cast("int") * sign).alias("d_nu"),
                        (F.col("amount").isNotNull().cast("int") * sign).alias("d_na"))

    # Each version adds itself on its day and removes itself on the next version's day.
    changes = F.filter(F.array(delta(F.col("_ingestion_date"), 1), delta(F.col("_until"), -1)),
                       lambda d: d["day"].isNotNull())
    deltas = (versions.select("month", F.explode(changes).alias("d")).select("month", "d.*")
              .groupBy("day", "month")
              .agg(*[F.sum(c).alias(c) for c in ("d_items", "d_units", "d_amount", "d_nu", "d_na")]))
    wm = Window.partitionBy("month").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = deltas.select(
        "day", "month", *[F.sum(c).over(wm).alias(c[2:]) for c in ("d_items", "d_units", "d_amount", "d_nu", "d_na")],
        F.lead("day").over(Window.partitionBy("month").orderBy("day")).alias("next_change"))
    last_day = itens.select(F.max("_ingestion_date")).scalar()
    spans = running.select(
        "*", F.explode(F.sequence("day", F.coalesce(F.date_sub("next_change", 1), last_day)))
        .alias("as_of"))
    days = itens.select(F.col("_ingestion_date").alias("as_of")).distinct()
    return (spans.join(F.broadcast(days), "as_of").where(F.col("items") > 0)
            .select("as_of", "month", F.col("items").cast("bigint").alias("itens"),
                    F.when(F.col("nu") > 0, F.col("units")).cast("bigint").alias("unidades"),
                    round_money(F.when(F.col("na") > 0, F.col("amount"))).alias("receita_total")))


def segments_over_time(history: DataFrame) -> DataFrame:
    """One row per customer: its segments with the time each began, in order.

    A customer has at most one version per ingestion day, so the list stays short.
    """
    return history.groupBy("cliente_id").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "segmento"))).alias("_segments"))


def revenue_by_segment_at_sale(items: DataFrame, history: DataFrame) -> DataFrame:
    """Items and revenue per month, by the customer's segment at the sale and by the current one.

    Items before the first version count for that one, items without a time for the current one.
    Items meet one row per customer, which holds all versions, instead of one row per version.
    """
    segments = F.col("_segments")
    begun = F.filter(segments, lambda v: v["valid_from"] <= F.col("data_item"))
    current = F.get(segments, F.size(segments) - 1)
    at_sale = F.when(F.col("data_item").isNull(), current) \
        .otherwise(F.coalesce(F.get(begun, F.size(begun) - 1), F.get(segments, 0)))
    placed = items.select("cliente_id", "data_item", "quantidade", "valor_unitario") \
        .join(segments_over_time(history), "cliente_id", "left")
    return (placed.groupBy(month_of("data_item").alias("month"),
                           fill_label(at_sale["segmento"], NO_SEGMENT).alias("segmento_na_venda"),
                           fill_label(current["segmento"], NO_SEGMENT).alias("segmento_atual"))
            .agg(F.count(F.lit(1)).alias("itens"),
                 F.sum(line_amount("quantidade", "valor_unitario")).alias("_receita"))
            .select("month", "segmento_na_venda", "segmento_atual", "itens", revenue().alias("receita_total")))


def basket_pairs_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of categories bought in one order, with support and lift.

    An order is reduced to its set of categories and equal sets are counted, so pairs are formed
    once per distinct set, however many orders or items it stands for.
    """
    baskets = (item_categories(items.where("pedido_id is not null").select("pedido_id", "produto_id"), products)
               .groupBy("pedido_id").agg(F.sort_array(F.collect_set("categoria")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    with_a = baskets.select("n", "basket", F.explode("basket").alias("a"))
    pairs = with_a.select("n", "a", F.explode(F.filter("basket", lambda b: b >= F.col("a"))).alias("b")) \
        .groupBy("a", "b").agg(F.sum("n").alias("pedidos"))
    alone = pairs.where("a = b")
    orders = baskets.agg(F.sum("n").cast("double").alias("orders"))
    return (pairs.where("a < b")
            .join(alone.select("a", F.col("pedidos").alias("with_a")), "a")
            .join(alone.select("b", F.col("pedidos").alias("with_b")), "b")
            .join(F.broadcast(orders))
            .select(F.col("a").alias("categoria_a"), F.col("b").alias("categoria_b"), "pedidos",
                    (F.col("pedidos") / F.col("orders")).alias("support"),
                    (F.col("pedidos") * F.col("orders") / (F.col("with_a").cast("double") * F.col("with_b")))
                    .alias("lift")))


def competitor_price_changes(offers: DataFrame) -> DataFrame:
    """Every price change of a followed offer, with the day since which the old price had stood.

    Spellings that differ in case or padding are one offer, and its price on a day is the lowest.
    Days without a price are passed over.
    """
    per_day = (offers.where(F.col("preco").isNotNull() & ~F.isnan("preco"))
               .groupBy(clean_text("produto", "lower").alias("produto"), clean_text("loja", "lower").alias("loja"),
                        F.col("_ingestion_date").alias("ingestion_date"))
               .agg(F.min("preco").alias("preco_novo")))
    of_offer = Window.partitionBy("produto", "loja").orderBy("ingestion_date")
    runs = per_day.withColumn("_before", F.lag("preco_novo").over(of_offer)) \
        .where("_before is null or _before <> preco_novo")
    old, new = F.col("preco_anterior"), F.col("preco_novo")
    return (runs.withColumn("anterior_desde", F.lag("ingestion_date").over(of_offer))
            .where("anterior_desde is not null").withColumnRenamed("_before", "preco_anterior")
            .select("produto", "loja", "ingestion_date", "preco_anterior", "preco_novo",
                    (F.try_divide(new - old, old) * 100).alias("variacao_percentual"), "anterior_desde"))


# -- jobs ---------------------------------------------------------------------------------


def _items(spark, tables_dir):
    return staging.stage_items(read_table(spark, tables_dir, "itens_pedido"))


def _products(spark, tables_dir):
    return staging.stage_products(read_table(spark, tables_dir, "produtos"))


def _customers(spark, tables_dir):
    return staging.stage_customers(read_table(spark, tables_dir, "clientes"))


def daily_sales_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_sales_by_state(_items(spark, tables_dir), _customers(spark, tables_dir))


def monthly_category_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_category_sales(_items(spark, tables_dir), _products(spark, tables_dir))


def customer_purchase_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_purchase_summary(_items(spark, tables_dir))


def top_products_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_by_category(_items(spark, tables_dir), _products(spark, tables_dir))


def price_gap_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_gap_by_day(_products(spark, tables_dir),
                            read_table(spark, tables_dir, "precos_concorrentes"))


def competitor_store_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return competitor_store_prices(read_table(spark, tables_dir, "precos_concorrentes"))


def stock_availability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_availability(read_table(spark, tables_dir, "precos_concorrentes"))


def order_status_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_transitions(read_table(spark, tables_dir, "pedidos"))


def orphan_item_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_item_revenue(_items(spark, tables_dir), read_table(spark, tables_dir, "produtos"),
                               read_table(spark, tables_dir, "clientes"))


def mart_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = _items(spark, tables_dir)
    sales = marts.daily_sales(items, marts.dim_products(_products(spark, tables_dir)),
                              _customers(spark, tables_dir))
    return mart_reconciliation(items, sales)


def revenue_as_of_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_as_of_day(read_table(spark, tables_dir, "itens_pedido"))


def cohort_retention(items: DataFrame) -> DataFrame:
    """Customers by first-purchase month and how many buy again N months later.

    Per (customer, month) activity is reduced first, so even the largest account contributes
    one row per month before anything is joined or counted.
    """
    active = (items.where(F.col("cliente_id").isNotNull() & F.col("data_item").isNotNull())
              .select("cliente_id", month_of("data_item").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("cliente_id"))
    offsets = active.withColumn("cohort_month", first).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
    counts = offsets.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_customers", size)
            .select("cohort_month", "months_since", "customers", "cohort_customers",
                    (F.col("customers") / F.col("cohort_customers")).alias("retention")))


def cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_retention(_items(spark, tables_dir))


def stale_competitor_offers(precos: DataFrame, min_days: int = 3) -> DataFrame:
    """Offers (product, store) whose price stayed the same over their latest ingestion days.

    Per (produto, loja, day) the priced offers must agree on one price; a run of consecutive
    days of the offer with that same price ending at its latest day is its stale streak.  A
    streak of ``min_days`` or more suggests the scraper reads a cached page.  One row per
    product and store with at most one row per day enters the window, so no offer can grow a
    task beyond the number of days.
    """
    per_day = (precos.where(F.col("preco").isNotNull())
               .groupBy("produto", "loja", "_ingestion_date")
               .agg(F.min("preco").alias("lo"), F.max("preco").alias("hi")))
    w = Window.partitionBy("produto", "loja").orderBy("_ingestion_date")
    changed = ~((F.col("lo") == F.col("hi")) & (F.lag("lo").over(w) == F.col("lo"))
                & (F.lag("hi").over(w) == F.col("hi"))).eqNullSafe(F.lit(True))
    runs = (per_day.withColumn("_run", F.sum(changed.cast("int")).over(w))
            .withColumn("_last", F.max("_run").over(Window.partitionBy("produto", "loja"))))
    streaks = runs.where(F.col("_run") == F.col("_last")).groupBy("produto", "loja").agg(
        F.count(F.lit(1)).alias("dias_sem_mudanca"), F.min("_ingestion_date").alias("desde"),
        F.max("_ingestion_date").alias("ultima_oferta"), F.min("lo").alias("preco"),
        F.min(F.col("lo") == F.col("hi")).alias("_single_price"))
    return (streaks.where(F.col("_single_price") & (F.col("dias_sem_mudanca") >= min_days))
            .select("produto", "loja", "preco", "dias_sem_mudanca", "desde", "ultima_oferta"))


def stale_competitor_offers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_competitor_offers(read_table(spark, tables_dir, "ofertas_acompanhadas"))


def revenue_by_segment_at_sale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_segment_at_sale(
        _items(spark, tables_dir), history.customer_history(read_table(spark, tables_dir, "clientes")))


def basket_pairs_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket_pairs_by_category(_items(spark, tables_dir), _products(spark, tables_dir))


def competitor_price_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return competitor_price_changes(read_table(spark, tables_dir, "ofertas_acompanhadas"))


def exact_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``group, mediana``: the middle value, or the mean of the two middle ones.

    Equal values are counted first, so a group of any size is ordered by its distinct values only.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    of_group = Window.partitionBy(group)
    upto = F.sum("n").over(of_group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.withColumn("upto", upto).withColumn("all", F.sum("n").over(of_group))
    lower = F.min(F.when(F.col("upto") * 2 >= F.col("all"), F.col(value)))
    upper = F.min(F.when(F.col("upto") * 2 > F.col("all"), F.col(value)))
    return placed.groupBy(group).agg(((lower + upper) / 2).alias("mediana"))


def suspect_competitor_prices(offers: DataFrame, factor: float = 20) -> DataFrame:
    """Offers priced above ``factor`` times the median of their category, or as far below it."""
    priced = offers.where(F.col("preco").isNotNull() & ~F.isnan("preco")).select(
        "produto", "loja", clean_text("categoria").alias("categoria"), "preco", F.col("_ingestion_date").alias("ingestion_date"))
    medians = exact_medians(priced, "categoria", "preco").withColumnRenamed("categoria", "_of")
    return (priced.join(medians, F.col("categoria").eqNullSafe(F.col("_of")))
            .where((F.col("preco") > F.col("mediana") * factor) | (F.col("preco") < F.col("mediana") / factor))
            .select("produto", "loja", "categoria", "preco", "mediana", "ingestion_date"))


def suspect_competitor_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suspect_competitor_prices(read_table(spark, tables_dir, "precos_concorrentes"))
