"""Streaming jobs over a table folder: each streams its raw table and runs to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.plans import staging
from feira.plans.history import HISTORY_COLUMNS
from feira.plans.staging import STAGED_ITEM_COLUMNS
from feira.session import new_run_dir
from feira.sources.raw import read_table, table_path
from feira.streaming import customers, items, pages


def stream_items_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = items.stream_items_upsert(spark, table_path(tables_dir, "itens_pedido"),
                                    new_run_dir(spark, "stream_items_upsert"))
    return out.select(*STAGED_ITEM_COLUMNS)


def stream_item_volume_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.stream_item_volume(spark, table_path(tables_dir, "itens_pedido"),
                                    new_run_dir(spark, "stream_item_volume"))


def stream_daily_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = staging.stage_products(read_table(spark, tables_dir, "produtos"))
    customers_ = staging.stage_customers(read_table(spark, tables_dir, "clientes"))
    return items.stream_daily_sales(spark, table_path(tables_dir, "itens_pedido"), products,
                                    customers_, new_run_dir(spark, "stream_daily_sales"))


def stream_api_pages_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.stream_api_pages_landing(spark, table_path(tables_dir, "paginas_api"),
                                          new_run_dir(spark, "stream_api_pages"))


def stream_offer_extraction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    offers, _ = pages.stream_offer_extraction(spark, table_path(tables_dir, "paginas_concorrentes"),
                                              new_run_dir(spark, "stream_offers"))
    return offers


def stream_customer_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = customers.stream_customer_snapshot(spark, table_path(tables_dir, "clientes"),
                                             new_run_dir(spark, "stream_customer_snapshot"))
    return out.select(*HISTORY_COLUMNS)
