"""A feed of inserts, updates and deletes from daily full snapshots.

A deleted row simply stops being delivered, so tables that keep the newest row of each key never
notice.  Here every snapshot is compared with the one before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.operators.dedup import dedup_latest
from feira.schemas import AUDIT_FIELDS, RAW_KEYS
from feira.sources.raw import read_table

DAY = "_ingestion_date"
#: Snapshot tables, and the column that tells which of a day's rows for one key is the newest.
SNAPSHOTS = {"clientes": ["data_cadastro"], "produtos": [], "pedidos": ["updated_at"]}


def snapshot_days(table: DataFrame) -> DataFrame:
    """Every ingestion day present in a table, with the day before and after it (a few rows)."""
    days = Window.partitionBy().orderBy(DAY)
    return table.select(DAY).distinct().select(
        F.col(DAY).alias("day"), F.lag(DAY).over(days).alias("day_before"), F.lead(DAY).over(days).alias("day_after"))


def snapshot_changes(table: DataFrame, key: str, order: Sequence[str] = ()) -> DataFrame:
    """What changed per key from one ingestion day to the next: (day, key, change, changed_columns).

    Each row is compared with its key's row before it, in one pass over the days of a key: a key
    without a row on the day before is new, one without a row on the day after is deleted then.
    """
    compared = [c for c in table.columns if c != key and c not in {f.name for f in AUDIT_FIELDS}]
    rows = dedup_latest(table, [key, DAY], order).join(
        F.broadcast(snapshot_days(table)), F.col(DAY) == F.col("day"))
    of_key = Window.partitionBy(key).orderBy("day")
    before = F.lag(F.struct("day", *compared)).over(of_key)
    seen = rows.withColumn("before", before).withColumn("next_seen", F.lead("day").over(of_key))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in compared]))

    def event(day: str, change: str, columns: F.Column = F.lit(None).cast("array<string>")) -> F.Column:
        return F.struct(F.col(day).alias("ingestion_date"), F.lit(change).alias("change"), columns.alias("changed_columns"))

    follows = F.col("before.day").eqNullSafe(F.col("day_before"))
    arrived = F.when(F.col("day_before").isNull(), None).when(~follows, event("day", "insert")) \
        .when(F.size("differing") > 0, event("day", "update", F.col("differing")))
    left = F.when(~F.col("next_seen").eqNullSafe(F.col("day_after")), event("day_after", "delete"))
    return seen.withColumn("differing", differing).select(
        F.col(key).alias("key_value"), F.explode(F.array_compact(F.array(arrived, left))).alias("event")) \
        .select("event.ingestion_date", "key_value", "event.change", "event.changed_columns")


def source_change_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All changes of customers, products and orders between consecutive snapshots."""
    feeds = [snapshot_changes(read_table(spark, tables_dir, name), RAW_KEYS[name], order)
             .select(F.lit(name).alias("table_name"), "*") for name, order in SNAPSHOTS.items()]
    return reduce(lambda a, b: a.unionByName(b), feeds)
