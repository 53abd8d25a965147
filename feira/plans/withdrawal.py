"""Undoes a faulty order item load after later loads have been merged.

The staged table keeps the ingestion day of each item's current version, which tells what the faulty
day left there.  Those items return to their newest version from another day, or vanish.  Items that
a later day has changed since are left alone.

Every step looks at the tables as they are, so a run that stopped half way is finished by repeating it,
and withdrawing a day again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.plans import marts, staging
from feira.plans.incremental import StagedItems
from feira.schemas import ITENS_PEDIDO
from feira.session import new_run_dir
from feira.sources import sinks
from feira.sources.raw import read_table

DAY = "_ingestion_date"


def read_items(spark: SparkSession, raw_root: str) -> DataFrame:
    return spark.read.schema(ITENS_PEDIDO).parquet(raw_root).select(*ITENS_PEDIDO.fieldNames())


def second_latest_day(raw: DataFrame) -> dt.date | None:
    """The day before the latest one loaded; None with fewer than two days."""
    days = raw.select(DAY).distinct().orderBy(F.desc(DAY)).limit(2).collect()
    return days[1][0] if len(days) == 2 else None


def withdraw_load(spark: SparkSession, raw_root: str, staged: StagedItems, day: dt.date) -> DataFrame:
    """Removes ``day`` from the raw items and from the staged ones; returns the staged items.

    The day stays in the merge log.  To load it again, merge its new batch as a correction.
    """
    faulty = F.col(DAY) == F.lit(day)
    raw = read_items(spark, raw_root)
    if not raw.where(faulty).isEmpty():
        sinks.load_day(raw.limit(0), raw_root, day=day)
    items = staged.current()
    left_by_day = items.where(faulty).select("item_id")
    if not left_by_day.isEmpty():
        earlier = read_items(spark, raw_root).where(~faulty).join(left_by_day, "item_id", "left_semi") \
            .select(*ITENS_PEDIDO.fieldNames())
        staged.replace_typed(items.where(~faulty).unionByName(staging.stage_items(earlier)))
    return staged.current()


def withdraw_item_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads and merges all days, withdraws the second latest and republishes the daily sales."""
    lake = new_run_dir(spark, "withdrawal")
    raw_root, staged = f"{lake}/raw/itens_pedido", StagedItems(spark, f"{lake}/staged")
    itens = read_table(spark, tables_dir, "itens_pedido")
    sinks.load_day(itens, raw_root)
    staged.backfill(itens)
    day = second_latest_day(itens)
    items = staged.current() if day is None else withdraw_load(spark, raw_root, staged, day)
    products = marts.dim_products(staging.stage_products(read_table(spark, tables_dir, "produtos")))
    customers = staging.stage_customers(read_table(spark, tables_dir, "clientes"))
    sinks.publish(marts.daily_sales(items, products, customers), "fct_vendas_diarias")
    return items
