"""Data-quality jobs on raw and staged tables: key checks, profiles, load checks, audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import extract_price_decimal, parse_locale_amount, parse_utc_timestamp, strip_amount
from feira.operators import checks
from feira.operators.dedup import dedup_latest
from feira.operators.profile import duplicate_rows, null_profile
from feira.plans import staging
from feira.schemas import DAILY_TABLES, RAW_KEYS
from feira.sources import api_pages
from feira.sources.raw import read_table, table_exists

ACCEPTED_STATUS = ("pago", "pendente", "cancelado", "reembolsado")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Non-NULL keys delivered two or more times within one ingestion day."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(F.col("_ingestion_date").alias("ingestion_date"), F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .select(F.lit(table_name).alias("table_name"), "ingestion_date",
                    F.col("key_value").cast("bigint").alias("key_value"), "n"))


def unpriced_products(produtos: DataFrame) -> DataFrame:
    newest = staging.newest_products(produtos)
    return (newest.where(parse_locale_amount("preco_tabela").isNull())
            .select("produto_id", F.col("preco_tabela").alias("preco_tabela_raw")))


def status_violations(stg_pedidos: DataFrame) -> DataFrame:
    return checks.accepted_values_violations(stg_pedidos, "status", ACCEPTED_STATUS)


def orphan_items(items: DataFrame, produtos: DataFrame, clientes: DataFrame) -> DataFrame:
    """Items whose non-NULL product or customer key is unknown, one row per relation.

    One pass over the items: left joins to the distinct known keys flag both relations.
    """
    def known(parent, key):
        return (parent.select(key).where(F.col(key).isNotNull()).distinct()
                .withColumn(f"_has_{key}", F.lit(True)))

    flagged = (items.join(known(produtos, "produto_id"), "produto_id", "left")
               .join(known(clientes, "cliente_id"), "cliente_id", "left"))
    misses = F.array_compact(F.array(
        F.when(F.col("produto_id").isNotNull() & F.col("_has_produto_id").isNull(),
               F.struct(F.lit("produto").alias("relation"), F.col("produto_id").alias("missing_id"))),
        F.when(F.col("cliente_id").isNotNull() & F.col("_has_cliente_id").isNull(),
               F.struct(F.lit("cliente").alias("relation"), F.col("cliente_id").alias("missing_id")))))
    return flagged.select("item_id", F.explode(misses).alias("m")).select("item_id", "m.relation", "m.missing_id")


def shared_cpf(stg_clientes: DataFrame) -> DataFrame:
    return (checks.shared_identifier_violations(stg_clientes, "cpf", "cliente_id")
            .select("cpf", F.col("owners").alias("clientes_distintos")))


def negative_items(items: DataFrame) -> DataFrame:
    return (checks.negative_violations(items, ["quantidade", "valor_unitario"])
            .select("item_id", "quantidade", "valor_unitario"))


def late_items(itens: DataFrame) -> DataFrame:
    """Rows of later loads whose item day lies 2+ days before the load day, by band."""
    first_day = itens.select(F.min("_ingestion_date")).scalar()
    day = F.to_date(parse_utc_timestamp("data_item"))
    lagged = (itens.where(F.col("_ingestion_date") > first_day)
              .select("item_id", "_ingestion_date", day.alias("item_day"))
              .where(F.col("item_day").isNotNull())
              .withColumn("lag", F.datediff("_ingestion_date", "item_day")))
    band = (F.when(F.col("lag") >= 31, "31+").when(F.col("lag") >= 8, "8-30")
            .when(F.col("lag") >= 2, "2-7"))
    return (lagged.withColumn("band", band).where(F.col("band").isNotNull())
            .groupBy(F.col("_ingestion_date").alias("ingestion_date"), "band")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("item_id").alias("items"),
                 F.min("item_day").alias("earliest_item_day")))


def item_corrections(itens: DataFrame) -> DataFrame:
    """Items whose first-day and last-day rows differ in quantity, price or time."""
    per_day = dedup_latest(itens, ["item_id", "_ingestion_date"])
    row = F.struct("quantidade", "valor_unitario", "data_item")
    spans = (per_day.groupBy("item_id")
             .agg(F.min("_ingestion_date").alias("first_day"), F.max("_ingestion_date").alias("last_day"),
                  F.min_by(row, "_ingestion_date").alias("b"), F.max_by(row, "_ingestion_date").alias("a"))
             .where(F.col("first_day") < F.col("last_day")))
    differs = F.lit(False)
    for c in ("quantidade", "valor_unitario", "data_item"):
        differs = differs | ~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    return spans.where(differs).select(
        "item_id", "first_day", "last_day",
        F.col("b.quantidade").alias("quantidade_before"), F.col("a.quantidade").alias("quantidade_after"),
        F.col("b.valor_unitario").alias("valor_before"), F.col("a.valor_unitario").alias("valor_after"),
        F.col("b.data_item").alias("data_item_before"), F.col("a.data_item").alias("data_item_after"))


def price_rule_audit(produtos: DataFrame, pedidos: DataFrame) -> DataFrame:
    """Every distinct raw price text with the readings of the three price rules."""
    texts = (produtos.select(F.col("preco_tabela").alias("price_text"))
             .unionByName(pedidos.select(F.col("valor_unitario").alias("price_text")))
             .where(F.col("price_text").isNotNull()).distinct())
    out = texts.select("price_text",
                       strip_amount("price_text").alias("strip_reading"),
                       parse_locale_amount("price_text").alias("locale_reading"),
                       extract_price_decimal("price_text").alias("page_reading"))
    agree = (F.col("strip_reading").eqNullSafe(F.col("locale_reading"))
             & F.col("locale_reading").eqNullSafe(F.col("page_reading")))
    return out.withColumn("disagree", ~agree)


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per table and ingestion day, plus the order NULL-key counts."""
    frames = []
    for name in DAILY_TABLES:
        if not table_exists(spark, tables_dir, name):
            continue
        df = read_table(spark, tables_dir, name)
        extra = ([F.count_if(F.col("cliente_id").isNull()).alias("null_cliente"),
                  F.count_if(F.col("produto_id").isNull()).alias("null_produto")]
                 if name == "pedidos" else
                 [F.lit(0).cast("bigint").alias("null_cliente"), F.lit(0).cast("bigint").alias("null_produto")])
        frames.append(df.groupBy(F.col("_ingestion_date").alias("ingestion_date"))
                      .agg(F.count(F.lit(1)).alias("n"), *extra)
                      .select(F.lit(name).alias("table_name"), "*"))
    return union_all(frames)


def raw_load_checks(counts: DataFrame, expected_items: int = 5_000_000,
                    tolerance: float = 0.001) -> DataFrame:
    """Per ingestion day: the five load checks on raw tables (report only, never blocking)."""
    def n(table):
        return F.coalesce(F.sum(F.when(F.col("table_name") == table, F.col("n"))), F.lit(0))

    per_day = counts.groupBy("ingestion_date").agg(
        n("precos_concorrentes").alias("precos"), n("clientes").alias("clientes"),
        n("produtos").alias("produtos"), n("itens_pedido").alias("itens"), n("pedidos").alias("pedidos"),
        F.coalesce(F.sum(F.when(F.col("table_name") == "pedidos", F.col("null_cliente") + F.col("null_produto"))),
                   F.lit(0)).alias("null_keys"))
    rate = F.coalesce(F.try_divide(F.col("null_keys").cast("double"), F.col("pedidos") * 2.0), F.lit(1.0))
    minimum = expected_items * (1 - tolerance)
    rules = [
        ("precos_row_count", "warn", F.col("precos").cast("double"), F.col("precos") >= 5),
        ("clientes_row_count", "error", F.col("clientes").cast("double"), F.col("clientes") >= 1),
        ("produtos_row_count", "error", F.col("produtos").cast("double"), F.col("produtos") >= 1),
        ("itens_pedido_volume", "error", F.col("itens").cast("double"), F.col("itens") >= F.lit(minimum)),
        ("pedidos_null_rate", "warn", rate, rate <= 0.30),
    ]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.lit(sev).alias("severity"),
                 obs.alias("observed"), ok.alias("passed")) for name, sev, obs, ok in rules]))
    return per_day.select("ingestion_date", stacked.alias("r")).select(
        "ingestion_date", "r.check", "r.severity", "r.observed", "r.passed")


def table_load_metrics(df: DataFrame, table_name: str) -> DataFrame:
    """Per load run of a daily table: its day and rows (NULL key counts for orders)."""
    if table_name == "pedidos":
        nulls = [F.count_if(F.col("cliente_id").isNull()).alias("null_cliente_id"),
                 F.count_if(F.col("produto_id").isNull()).alias("null_produto_id")]
    else:
        nulls = [F.lit(None).cast("bigint").alias("null_cliente_id"),
                 F.lit(None).cast("bigint").alias("null_produto_id")]
    return (df.groupBy(F.col("_ingestion_run_id").alias("run_id"))
            .agg(F.max("_ingestion_date").alias("ingestion_date"),
                 F.count(F.lit(1)).alias("rows_loaded"), *nulls)
            .select(F.lit(table_name).alias("table_name"), "run_id", "ingestion_date", "rows_loaded",
                    F.lit(None).cast("bigint").alias("pages_read"),
                    F.lit(None).cast("bigint").alias("total_records"),
                    "null_cliente_id", "null_produto_id"))


# -- jobs ---------------------------------------------------------------------------------


def check_unique_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_all([repeated_keys(read_table(spark, tables_dir, t), t, k)
                      for t, k in RAW_KEYS.items()])


def check_unpriced_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpriced_products(read_table(spark, tables_dir, "produtos"))


def check_status_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_violations(staging.stage_orders(read_table(spark, tables_dir, "pedidos")))


def check_orphan_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = staging.newest_items(read_table(spark, tables_dir, "itens_pedido"))
    return orphan_items(items, read_table(spark, tables_dir, "produtos"),
                        read_table(spark, tables_dir, "clientes"))


def check_shared_cpf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_cpf(staging.stage_customers(read_table(spark, tables_dir, "clientes")))


def check_negative_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_items(staging.stage_items(read_table(spark, tables_dir, "itens_pedido")))


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = []
    for name in DAILY_TABLES + ["paginas_api", "paginas_concorrentes"]:
        df = read_table(spark, tables_dir, name)
        day = F.col("_ingestion_date") if name in DAILY_TABLES else F.to_date("fetched_at")
        frames.append(null_profile(df, name, day))
    return union_all(frames)


def duplicate_extract_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_all([duplicate_rows(read_table(spark, tables_dir, t), t) for t in DAILY_TABLES])


def late_item_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_items(read_table(spark, tables_dir, "itens_pedido"))


def item_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_corrections(read_table(spark, tables_dir, "itens_pedido"))


def price_rule_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_rule_audit(read_table(spark, tables_dir, "produtos"),
                            read_table(spark, tables_dir, "pedidos"))


def raw_load_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_load_checks(daily_counts(spark, tables_dir))


def load_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = [table_load_metrics(read_table(spark, tables_dir, t), t) for t in DAILY_TABLES]
    frames.append(api_pages.api_page_metrics(read_table(spark, tables_dir, "paginas_api")))
    return union_all(frames)


def api_field_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api_pages.field_type_profile(read_table(spark, tables_dir, "paginas_api"))
