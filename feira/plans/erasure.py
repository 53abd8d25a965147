"""Erases the personal data of customers whom the source database has deleted.

Raw snapshots, the customer history and the published dimension all keep a customer long after the
source has dropped it.  Each table is rewritten in place, superseded versions included, so that no
file holds an erased value afterwards.  Only days and versions with something to erase are touched,
and a second run changes nothing.

New contents are written beside a table before they replace it.  A run that stops in between leaves
them there, and the next one puts them in place before it does anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.plans import history
from feira.schemas import CLIENTES
from feira.session import new_run_dir
from feira.sources import sinks
from feira.sources.raw import read_table
from feira.sources.versions import VersionedTable

PERSONAL = ("nome", "cpf", "email", "cidade")
DAY = "_ingestion_date"


def current_customers(clientes: DataFrame) -> DataFrame:
    """The ids on the latest ingestion day; all other customers have been deleted."""
    latest = clientes.select(F.max(DAY)).scalar()
    return clientes.where(F.col(DAY) == latest).select(F.col("cliente_id").alias("_current")) \
        .where("_current is not null").distinct()


def erased(rows: DataFrame, current: DataFrame) -> DataFrame:
    """``rows`` with personal data only where the customer is current.

    A row without an id cannot be tied to a current customer.
    """
    stays = F.col("_current").isNotNull()
    return rows.join(current, F.col("cliente_id") == F.col("_current"), "left").select(
        *[F.when(stays, F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in rows.columns])


def holding_erasable(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Rows that still hold personal data of deleted customers."""
    known = F.coalesce(*[F.col(c).cast("string") for c in PERSONAL if c in rows.columns]).isNotNull()
    return rows.where(known).join(current, F.col("cliente_id") == F.col("_current"), "left_anti")


class Aside:
    """New contents of tables, written beside them until they are in place."""

    def __init__(self, spark: SparkSession, root: str):
        self.pending = VersionedTable(spark, f"{root.rstrip('/')}.rewriting")
        self.spark = spark

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        return self.pending.write(rows, name)

    def waiting(self) -> list[str]:
        """Names of the contents that are not in place yet."""
        return [name for name in self.pending.versions() if not self.pending.read(name).isEmpty()]

    def placed(self, name: str) -> None:
        """Empties the copy, which would otherwise outlive later erasures."""
        rows = self.pending.read(name)
        self.spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(self.pending.path(name))


def erase_raw(spark: SparkSession, root: str, current: DataFrame) -> DataFrame:
    """Erases in the raw customer table, which is partitioned by ingestion day."""
    aside, name = Aside(spark, root), "days"

    def put_in_place() -> None:
        sinks.load_day(aside.pending.read(name).select(*CLIENTES.fieldNames()), root)
        aside.placed(name)

    if aside.waiting():
        put_in_place()
    table = spark.read.schema(CLIENTES).parquet(root)
    days = holding_erasable(table, current).select(F.col(DAY).alias("_day")).distinct()
    aside.write(name, erased(table.join(F.broadcast(days), F.col(DAY) == F.col("_day"), "left_semi"), current))
    if aside.waiting():
        put_in_place()
    return spark.read.schema(CLIENTES).parquet(root).select(*CLIENTES.fieldNames())


def erase_versions(spark: SparkSession, root: str, current: DataFrame) -> None:
    """Erases in every version of a published table or history, superseded ones included."""
    table, aside = VersionedTable(spark, root), Aside(spark, root)

    def put_in_place(name: str) -> None:
        table.write(aside.pending.read(name), name)
        aside.placed(name)

    for name in aside.waiting():
        put_in_place(name)
    for name in table.versions():
        rows = table.read(name)
        if not holding_erasable(rows, current).isEmpty():
            aside.write(name, erased(rows, current))
            put_in_place(name)


def erase_deleted_customers(spark: SparkSession, raw_root: str, versioned_roots: list[str]) -> DataFrame:
    """Erases deleted customers in the raw table and all tables made from it; returns the raw table."""
    # Written first: the raw table it comes from is about to be replaced.
    ids = f"{new_run_dir(spark, 'current_customers')}/ids"
    current_customers(spark.read.schema(CLIENTES).parquet(raw_root)).write.parquet(ids)
    current = spark.read.parquet(ids)
    for root in versioned_roots:
        erase_versions(spark, root, current)
    return erase_raw(spark, raw_root, current)


def erase_deleted_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the customer snapshots, keeps their history and dimension, and erases in all of them."""
    lake = new_run_dir(spark, "erasure")
    clientes = read_table(spark, tables_dir, "clientes")
    sinks.load_day(clientes, f"{lake}/raw/clientes")
    versions = history.snapshot_customers_incremental(spark, clientes, f"{lake}/clientes_scd", backfill=True)
    sinks.materialize(spark, history.dim_customers(versions), "dim_clientes", f"{lake}/dim_clientes")
    return erase_deleted_customers(spark, f"{lake}/raw/clientes", [f"{lake}/clientes_scd", f"{lake}/dim_clientes"])
