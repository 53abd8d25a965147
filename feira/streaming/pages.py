"""Fetched pages as streams: API order landing and competitor offer extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.schemas import PAGINAS_API, PAGINAS_CONCORRENTES, PEDIDOS
from feira.sources import api_pages, html_pages
from feira.sources.upsert_table import UpsertTable
from feira.streaming.core import run_to_completion, stream_source

PAGE_ORDERS = T.StructType(PEDIDOS.fields + [T.StructField("_page", T.IntegerType()),
                                              T.StructField("_fetched_at", T.TimestampType()),
                                              T.StructField("_page_id", T.LongType()),
                                              T.StructField("_has_order", T.BooleanType())])


def latest_counting_pages(pages: DataFrame) -> DataFrame:
    """Per (run_id, page), the latest-fetched counting reply."""
    decoded = api_pages.decode_pages(pages)
    ok = decoded.where((F.col("http_status") == 200) & F.col("decoded.is_data_page"))
    latest = ok.groupBy("run_id", "page").agg(
        F.max(F.struct("fetched_at", "page_id", "decoded")).alias("p"))
    return latest.select("run_id", "page", "p.fetched_at", "p.page_id", "p.decoded")


def without_outdated(latest: DataFrame, landed: DataFrame) -> DataFrame:
    """Replies without those of pages that have landed from a later fetch."""
    known = landed.select(F.col("_ingestion_run_id").alias("_run"), "_page", "_fetched_at", "_page_id").distinct()
    later = (F.col("_fetched_at") > F.col("fetched_at")) | (
        (F.col("_fetched_at") == F.col("fetched_at")) & (F.col("_page_id") > F.col("page_id")))
    return latest.join(known, F.col("run_id").eqNullSafe(F.col("_run")) & F.col("page").eqNullSafe(F.col("_page"))
                       & later, "left_anti")


def stream_api_pages_landing(spark: SparkSession, source: str, root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Land API replies as raw order rows; a refetched page replaces its earlier rows.

    The rows of each (run_id, page) are one key of an upsert table partitioned by ingestion
    day, so a later fetch of the page (even on another day) swaps its rows and restarts or
    replays never duplicate them.  Replies that arrive after a later fetch of their page are passed
    over.  A page without orders keeps one row that only holds its place.
    """
    table = UpsertTable(spark, f"{root}/pedidos", PAGE_ORDERS, ["_ingestion_run_id", "_page"],
                        "_ingestion_date")

    def process(batch: DataFrame, batch_id: int) -> None:
        latest, landed = latest_counting_pages(batch), table.read()
        if landed is not None:
            latest = without_outdated(latest, landed)
        rows = latest.select("run_id", "page", "fetched_at", "page_id", F.explode_outer("decoded.orders").alias("o"))
        rows = rows.select(*api_pages.order_columns("o"), F.to_date("fetched_at").alias("_ingestion_date"),
                           F.col("run_id").alias("_ingestion_run_id"), F.col("page").alias("_page"),
                           F.col("fetched_at").alias("_fetched_at"), F.col("page_id").alias("_page_id"),
                           F.col("o").isNotNull().alias("_has_order"))
        table.upsert(rows)

    run_to_completion(stream_source(spark, source, PAGINAS_API, max_files_per_trigger), process, f"{root}/checkpoint")
    landed = table.read().where("_has_order")
    return landed.select(*PEDIDOS.fieldNames())


OFFER_ROWS = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("strategy", T.StringType()),
    T.StructField("ordinal", T.IntegerType()), T.StructField("produto", T.StringType()),
    T.StructField("loja", T.StringType()), T.StructField("categoria", T.StringType()),
    T.StructField("preco", T.DoubleType()), T.StructField("estoque_status", T.StringType()),
    T.StructField("_ingestion_date", T.DateType())])
REJECT_ROWS = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("reason", T.StringType()),
    T.StructField("html_chars", T.LongType()), T.StructField("_ingestion_date", T.DateType())])


def stream_offer_extraction(spark: SparkSession, source: str, root: str,
                            max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Extract offers from arriving pages; rejected pages go to their own table.

    Both tables are keyed by page_id and partitioned by fetch day, so a replayed batch
    rewrites the same rows instead of adding copies.
    """
    offers = UpsertTable(spark, f"{root}/offers", OFFER_ROWS, ["page_id"], "_ingestion_date")
    rejects = UpsertTable(spark, f"{root}/rejected", REJECT_ROWS, ["page_id"], "_ingestion_date")

    def process(pages: DataFrame, batch_id: int) -> None:
        by_rule = html_pages.extract_offers(pages).cache()
        won = html_pages.winning_offers(by_rule).withColumn("_ingestion_date", F.to_date("fetched_at"))
        offers.upsert(won.select(*OFFER_ROWS.fieldNames()))
        bad = html_pages.rejected_pages(by_rule).withColumn("_ingestion_date", F.to_date("fetched_at"))
        rejects.upsert(bad.select(*REJECT_ROWS.fieldNames()))
        by_rule.unpersist()

    pages = stream_source(spark, source, PAGINAS_CONCORRENTES, max_files_per_trigger)
    run_to_completion(pages, process, f"{root}/checkpoint", "append")
    empty_offers = spark.createDataFrame([], OFFER_ROWS)
    empty_rejects = spark.createDataFrame([], REJECT_ROWS)
    return offers.read() or empty_offers, rejects.read() or empty_rejects
