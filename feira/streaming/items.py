"""Order items as a stream: staged upsert, load volume per day, and the daily sales mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.plans import marts, staging
from feira.plans.incremental import ITEM_DAY, StagedItems
from feira.schemas import ITENS_PEDIDO
from feira.session import FINER
from feira.sources.upsert_table import UpsertTable
from feira.sources.versions import VersionedTable
from feira.streaming.core import run_to_completion, stream_source


class NewestItems:
    """The newest raw row of every item that a stream has brought, in a table under ``root``.

    The same ordering as batch staging, so arrival order and batch boundaries never matter.  A batch
    is compared with the stored rows of its own items; nothing is kept in the stream's state.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = UpsertTable(spark, root, ITENS_PEDIDO, ["item_id"], "_ingestion_date")

    def of(self, batch: DataFrame) -> DataFrame:
        """For each item of a batch, the newest of its rows in the batch and the table."""
        rows, stored = staging.newest_items(batch), self.table.read()
        if stored is None:
            return rows
        known = stored.join(rows.select("item_id"), "item_id", "left_semi").select(*rows.columns)
        return staging.newest_items(rows.unionByName(known))


def stream_items_upsert(spark: SparkSession, source: str, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the staged items table upserted from a stream of raw item files."""
    staged, newest = StagedItems(spark, f"{root}/staged"), NewestItems(spark, f"{root}/newest")

    def process(batch: DataFrame, batch_id: int) -> None:
        changed = newest.of(batch).persist()
        newest.table.upsert(changed)
        staged.upsert_typed(staging.type_items(changed))
        changed.unpersist()

    run_to_completion(stream_source(spark, source, ITENS_PEDIDO, max_files_per_trigger), process, f"{root}/checkpoint")
    return staged.current()


VOLUME_SCHEMA = T.StructType([
    T.StructField("_ingestion_date", T.DateType()), T.StructField("_ingestion_run_id", T.StringType()),
    T.StructField("item_id", T.LongType()), T.StructField("n", T.LongType()),
    T.StructField("negative", T.LongType()), T.StructField("batch", T.LongType())])


def by_item(rows: DataFrame, *more: str) -> DataFrame:
    """Rows dealt out by item before they are counted.

    Nearly every row has an item of its own, so counting first in the tasks that read the files would
    hold all their rows in memory and save nothing.
    """
    return rows.repartition(FINER * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "item_id", *more)


def stream_item_volume(spark: SparkSession, source: str, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running rows, distinct items, NULL ids and negative rows per ingestion day and run.

    Each batch adds its counts per (day, run, item_id) to a table partitioned by day; a replayed batch
    replaces its own.  The summary is an aggregate of that table.
    """
    table = UpsertTable(spark, f"{root}/counts", VOLUME_SCHEMA, ["batch"], "_ingestion_date", cluster_by=["item_id"])
    negative = F.coalesce(F.col("quantidade") < 0, F.lit(False)) | F.coalesce(F.col("valor_unitario") < 0, F.lit(False))

    # Rows without an id are dealt out too, and so may have several counts in a batch.
    share = F.when(F.col("item_id").isNull(), F.pmod(F.xxhash64("pedido_id", "cliente_id", "produto_id"), F.lit(1000)))

    def process(batch: DataFrame, batch_id: int) -> None:
        counts = by_item(batch.withColumn("share", share), "share") \
            .groupBy("_ingestion_date", "_ingestion_run_id", "item_id", "share") \
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(negative).alias("negative"))
        table.upsert(counts.withColumn("batch", F.lit(batch_id).cast("long")))

    run_to_completion(stream_source(spark, source, ITENS_PEDIDO, max_files_per_trigger), process, f"{root}/checkpoint")
    return volume_summary(table.read())


def volume_summary(counts: DataFrame) -> DataFrame:
    """Totals per day and run of counts that several batches may have of one item."""
    items = by_item(counts).groupBy("_ingestion_date", "_ingestion_run_id", "item_id") \
        .agg(F.sum("n").alias("n"), F.sum("negative").alias("negative"))
    return (items.groupBy(F.col("_ingestion_date").alias("ingestion_date"),
                          F.col("_ingestion_run_id").alias("run_id"))
            .agg(F.sum("n").alias("rows"), F.count("item_id").alias("items"),
                 F.coalesce(F.sum(F.when(F.col("item_id").isNull(), F.col("n"))), F.lit(0)).alias("null_item_ids"),
                 F.sum("negative").alias("negative_rows")))


def stream_daily_sales(spark: SparkSession, source: str, products: DataFrame,
                       customers: DataFrame, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily sales mart current as items stream in.

    Each batch upserts the changed items into the staged table, then recomputes the mart
    only for the item days the batch touched (old and new days of changed items) and commits
    a new mart version in which those days are replaced.  Re-running a committed batch is a
    no-op.  The touched days are written down before the items change, so a batch that stopped
    between the two still knows the days its items have left.
    """
    staged, newest = StagedItems(spark, f"{root}/staged"), NewestItems(spark, f"{root}/newest")
    mart, touched_days = VersionedTable(spark, f"{root}/mart"), VersionedTable(spark, f"{root}/touched_days")
    products = marts.dim_products(products)

    def process(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        if version in mart.versions():
            return
        changed = newest.of(batch).persist()
        typed = staging.type_items(changed)
        if version not in touched_days.versions():
            current = staged.items.read()
            days = typed.select(F.to_date("data_item").alias(ITEM_DAY))
            if current is not None:
                days = days.union(current.join(typed.select("item_id"), "item_id", "left_semi").select(ITEM_DAY))
            touched_days.write(days.distinct(), version)
        touched = [r[0] for r in touched_days.read(version).collect()]
        newest.table.upsert(changed)
        staged.upsert_typed(typed)
        changed.unpersist()
        values = [d for d in touched if d is not None]
        items = staged.items.read()
        in_scope = F.col(ITEM_DAY).isin(values) if values else F.lit(False)
        if None in touched:
            in_scope = in_scope | F.col(ITEM_DAY).isNull()
        fresh = marts.daily_sales(items.where(in_scope).drop(ITEM_DAY), products, customers)
        previous = mart.read()
        if previous is None:
            merged = fresh
        else:
            keep = ~(F.col("data").isin(values) if values else F.lit(False))
            if None in touched:
                keep = keep & F.col("data").isNotNull()
            else:
                keep = keep | F.col("data").isNull()
            merged = previous.where(keep).unionByName(fresh)
        mart.write(merged, version)

    run_to_completion(stream_source(spark, source, ITENS_PEDIDO, max_files_per_trigger), process, f"{root}/checkpoint")
    return mart.read()
