"""Landing and loading jobs: raw extracts, API orders, competitor offers, appends, archives."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.schemas import ORDER_FIELDS, PEDIDOS, PRECOS_CONCORRENTES
from feira.session import delete_run_dir, new_run_dir, use_utc
from feira.sources import api_pages, html_pages, sinks
from feira.sources.raw import read_raw_day, read_table

log = logging.getLogger(__name__)


def load_extracts_by_day(spark: SparkSession, extracts: DataFrame, landing_root: str,
                         table_root: str, table: str) -> list[dict]:
    """Land and load each ingestion day of an extract, ascending, as that day's partition."""
    reports = []
    days = sorted(r[0] for r in extracts.select("_ingestion_date").distinct().collect())
    for day in days:
        batch = extracts.where(F.col("_ingestion_date") == F.lit(day))
        runs = [r[0] for r in batch.select("_ingestion_run_id").distinct().collect()]
        for run in runs:
            sinks.land_files(batch.where(F.col("_ingestion_run_id") == run), landing_root, table, day, run)
        reports.append({"day": day, **sinks.load_day(batch, table_root)})
    return reports


def reload_day(spark: SparkSession, batch: DataFrame, day: dt.date, run_id: str,
               landing_root: str, table_root: str, table: str) -> dict:
    """Land and load a new run of one day; the day's previous rows are replaced."""
    stamped = sinks.stamp_ingestion(batch, day, run_id)
    sinks.land_files(stamped, landing_root, table, day, run_id)
    return sinks.load_day(stamped, table_root, day=day)


def read_loaded(spark: SparkSession, table_root: str, schema) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(schema).parquet(table_root).select(*schema.fieldNames())


def land_api_orders(spark: SparkSession, pages: DataFrame, landing_root: str,
                    table_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Flatten the day's API replies into raw order rows and load them by ingestion day.

    Per-run metrics (pages read, rows, reported total, NULLs of every order field) and a log of all
    replies are kept beside the landing; landing a run again replaces its own.  The log's ``reason``
    tells why a reply does not count (not a 200, or without a data array) and is NULL if it does.
    Replies are decoded once, into a table that is deleted afterwards.
    Returns the landed rows read back, the metrics and the rejected replies.
    """
    work = new_run_dir(spark, "decoded_replies")
    api_pages.decode_pages(pages).write.parquet(work)
    decoded = spark.read.parquet(work)
    sinks.load_day(api_pages.flatten_api_pages(decoded), table_root)
    replies = decoded.select(
        "page_id", "run_id", "page", "fetched_at", "http_status",
        F.when(F.col("http_status").eqNullSafe(200) & F.col("decoded.is_data_page"), None)
        .when(F.col("http_status") == 200, "no_data").otherwise("http_status").alias("reason"))
    kept = [_replace_runs(rows, f"{landing_root.rstrip('/')}/{name}") for name, rows in (
        ("api_metrics", api_pages.api_page_metrics(decoded, ORDER_FIELDS)), ("api_replies", replies))]
    delete_run_dir(spark, work)
    return read_loaded(spark, table_root, PEDIDOS), kept[0], kept[1].where("reason is not null")


def _replace_runs(rows: DataFrame, root: str) -> DataFrame:
    """Replaces the rows of the runs in ``rows`` and returns those of all runs."""
    sinks.load_day(rows, root, partition="run_id")
    return rows.sparkSession.read.schema(rows.schema).parquet(root).select(*rows.columns)


def land_competitor_offers(spark: SparkSession, pages: DataFrame, table_root: str,
                           quarantine_root: str, run_id: str) -> tuple[DataFrame, DataFrame]:
    """Extract offers by the first rule that yields rows and load them by fetch day.

    Pages with no offers go to a quarantine table; the load of the other pages goes on.  Loading a
    fetch day again replaces its offers and its quarantined pages, also where none are left.
    Pages are parsed once, into a table that is deleted afterwards.
    """
    work = new_run_dir(spark, "parsed_pages")
    html_pages.extract_offers(pages).write.parquet(work)
    by_rule = spark.read.parquet(work)
    days = [r[0] for r in by_rule.select(F.to_date("fetched_at")).distinct().collect()]
    offers = html_pages.winning_offers(by_rule).select(
        "produto", "loja", "categoria", "preco", "estoque_status",
        F.to_date("fetched_at").alias("_ingestion_date"), F.lit(run_id).alias("_ingestion_run_id"))
    rejected = html_pages.rejected_pages(by_rule).withColumns(
        {"run_id": F.lit(run_id), "_ingestion_date": F.to_date("fetched_at")})
    for rows, root in ((offers, table_root), (rejected, quarantine_root)):
        sinks.load_day(rows, root)
        filled = {r[0] for r in rows.select("_ingestion_date").distinct().collect()}
        for day in set(days) - filled - {None}:
            sinks.load_day(rows.where(F.lit(False)), root, day=day)
    delete_run_dir(spark, work)
    return read_loaded(spark, table_root, PRECOS_CONCORRENTES), read_loaded(spark, quarantine_root, rejected.schema)


# -- jobs ---------------------------------------------------------------------------------


def land_api_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "land_api_orders")
    landed, _, _ = land_api_orders(spark, read_table(spark, tables_dir, "paginas_api"),
                                   f"{run}/landing", f"{run}/raw/pedidos")
    return landed


def land_competitor_offers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "land_competitor_offers")
    landed, _ = land_competitor_offers(spark, read_table(spark, tables_dir, "paginas_concorrentes"),
                                       f"{run}/raw/precos_concorrentes", f"{run}/quarantine",
                                       sinks.new_run_id())
    return landed


def archive_competitor_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = f"{new_run_dir(spark, 'page_archive')}/paginas_concorrentes"
    pages = read_table(spark, tables_dir, "paginas_concorrentes")
    if not sinks.archive_pages(pages, root):
        return pages.withColumn("archive_date", F.to_date("fetched_at")).where(F.lit(False))
    schema = pages.schema.add("archive_date", "date")
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def read_raw_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_day(read_table(spark, tables_dir, "itens_pedido"))


def extract_source_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = read_table(spark, tables_dir, "itens_pedido")
    return sinks.extract_table(spark, source, "item_id", pieces=8, fetch_size=10_000)
