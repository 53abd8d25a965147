"""Incremental staging of order items.

The staged items table is merged one ingestion day at a time: a high-water mark (the latest
``_ingestion_date`` already merged, kept in a small merge log) picks the raw days still to
merge; each day's rows are reduced to the newest row per ``item_id``, typed, and upserted
(matching keys replaced, the rest inserted, nothing deleted).

The table is partitioned by item day and clustered by customer and product.  A merge appends its
batch, and now and then the batches are merged into the partitions (``UpsertTable``), since late
items and corrections spread over most days.  A merge that dies half way is simply run again: the
upsert of the same batch is idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.plans import staging
from feira.plans.staging import STAGED_ITEM_COLUMNS
from feira.session import new_run_dir, use_utc
from feira.sources.raw import read_table
from feira.sources.upsert_table import UpsertTable, path_exists

ITEM_DAY = "data_item_day"
STAGED_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("pedido_id", T.LongType()),
    T.StructField("cliente_id", T.LongType()), T.StructField("produto_id", T.LongType()),
    T.StructField("data_item", T.TimestampType()), T.StructField("quantidade", T.LongType()),
    T.StructField("valor_unitario", T.DecimalType(38, 9)),
    T.StructField("_ingestion_date", T.DateType()), T.StructField(ITEM_DAY, T.DateType()),
])
LOG_SCHEMA = "ingestion_date date, rows bigint, merged_at timestamp"


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key is in the batch, insert the rest; delete nothing."""
    return target.join(batch.select(key), key, "left_anti").unionByName(batch)


class StagedItems:
    """The staged items table under ``root``: ``root/items`` plus the merge log ``root/merges``."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/merges"
        self.items = UpsertTable(spark, f"{self.root}/items", STAGED_SCHEMA, ["item_id"], ITEM_DAY,
                                 cluster_by=["cliente_id", "produto_id"])

    def current(self) -> DataFrame | None:
        """The table as of now; later merges do not change what was read."""
        df = self.items.read()
        return df.select(*STAGED_ITEM_COLUMNS) if df is not None else None

    def high_water_mark(self) -> dt.date | None:
        if not path_exists(self.spark, self.log_path):
            return None
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).agg(
            F.max("ingestion_date")).first()[0]

    def upsert_typed(self, batch: DataFrame) -> None:
        """Upsert already staged (deduplicated, typed) rows."""
        self.items.upsert(batch.withColumn(ITEM_DAY, F.to_date("data_item")))

    def replace_typed(self, rows: DataFrame) -> None:
        """Replaces the whole table by already staged rows, which may come from the table itself."""
        self.items.replace(rows.withColumn(ITEM_DAY, F.to_date("data_item")))

    def backfill(self, itens: DataFrame) -> None:
        """Fill an empty table from all raw days in one pass and log every day as merged."""
        self.upsert_typed(staging.stage_items(itens))
        per_day = (itens.groupBy("_ingestion_date").agg(F.count(F.lit(1)).alias("rows"))
                   .where(F.col("_ingestion_date").isNotNull()).collect())
        now = dt.datetime.now(dt.timezone.utc)
        log = self.spark.createDataFrame([(r[0], r[1], now) for r in per_day], LOG_SCHEMA)
        log.write.mode("append").parquet(self.log_path)

    def merge(self, raw_batch: DataFrame, day: dt.date) -> None:
        """Dedup, type and upsert one raw batch, then log the merged day."""
        received = Observation("merged_rows")
        raw_batch = raw_batch.observe(received, F.count(F.lit(1)).alias("rows"))
        self.upsert_typed(staging.stage_items(raw_batch))
        rows = received.get.get("rows", 0)
        log = self.spark.createDataFrame([(day, rows, dt.datetime.now(dt.timezone.utc))], LOG_SCHEMA)
        log.write.mode("append").parquet(self.log_path)


def merge_new_days(spark: SparkSession, itens: DataFrame, root: str,
                   inclusive: bool = False, backfill: bool = False) -> DataFrame:
    """Merge every raw day above the high-water mark, one day per merge, ascending.

    With ``inclusive`` the day at the mark is merged again too (a corrected reload).  With
    ``backfill`` an empty table is first filled by one full refresh of all days, which equals
    merging them one by one; later days are merged one by one as usual.
    """
    staged = StagedItems(spark, root)
    mark = staged.high_water_mark()
    if backfill and mark is None:
        staged.backfill(itens)
        return staged.current()
    days = sorted(r[0] for r in itens.select("_ingestion_date").distinct().collect()
                  if r[0] is not None)
    for day in days:
        if mark is not None and (day < mark or (day == mark and not inclusive)):
            continue
        staged.merge(itens.where(F.col("_ingestion_date") == F.lit(day)), day)
        inclusive = False
        mark = day
    return staged.current()


def new_partitions(raw: DataFrame, mark: dt.date | None, inclusive: bool = False,
                   column: str = "_ingestion_date") -> DataFrame:
    """Raw rows after the high-water mark (at or after it when ``inclusive``).

    The mark is a literal, so the filter prunes day partitions statically; an empty target
    (no mark) takes every row.
    """
    if mark is None:
        return raw
    day = F.col(column)
    return raw.where(day >= F.lit(mark)) if inclusive else raw.where(day > F.lit(mark))


def merge_batch(spark: SparkSession, batch: DataFrame, root: str,
                inclusive: bool = False) -> DataFrame:
    """Merge one raw batch, keeping only rows above the mark (or at it when inclusive)."""
    staged = StagedItems(spark, root)
    batch = new_partitions(batch, staged.high_water_mark(), inclusive)
    day = batch.agg(F.max("_ingestion_date")).first()[0]
    if day is None:
        return staged.current()
    staged.merge(batch, day)
    return staged.current()


def stage_items_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_new_days(spark, read_table(spark, tables_dir, "itens_pedido"),
                          new_run_dir(spark, "staged_items"))
