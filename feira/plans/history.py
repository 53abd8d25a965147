"""Type-2 history of customers and of product prices, and the current customer dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.operators.dedup import dedup_latest
from feira.operators.scd2 import change_events, scd2_apply, scd2_replay
from feira.plans import staging
from feira.session import new_run_dir
from feira.sources import sinks
from feira.sources.raw import read_table
from feira.sources.versions import VersionedTable

CUSTOMER_TRACKED = ["nome", "cidade", "estado", "segmento", "email"]
CUSTOMER_COLUMNS = ["cliente_id", "nome", "cpf", "email", "cidade", "estado", "data_cadastro",
                    "segmento"]
HISTORY_COLUMNS = CUSTOMER_COLUMNS + ["valid_from", "valid_to", "version_id"]
PRODUCT_TRACKED = ["preco_tabela", "ativo"]


def day_start_utc(day: Column) -> Column:
    """00:00:00 UTC of a calendar day, as a timestamp."""
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0),
                            F.lit(0), F.lit("UTC"))


def customer_states(clientes: DataFrame) -> DataFrame:
    """Staged customer values per (cliente_id, ingestion day) where the key has rows."""
    per_day = dedup_latest(clientes, ["cliente_id", "_ingestion_date"], ["data_cadastro"])
    return staging.clean_customers(per_day, keep=("_ingestion_date",))


def customer_history(clientes: DataFrame) -> DataFrame:
    """The whole customer history, replayed over every ingestion day at once."""
    history = scd2_replay(customer_states(clientes), "cliente_id", "_ingestion_date",
                          CUSTOMER_TRACKED, day_start_utc(F.col("_ingestion_date")))
    return history.select(*HISTORY_COLUMNS)


def dim_customers(history: DataFrame) -> DataFrame:
    """The open version of each customer, with the time it became current."""
    return history.where(F.col("valid_to").isNull()).select(
        "cliente_id", "nome", "cpf", "email", "cidade", "estado", "segmento", "data_cadastro",
        F.col("valid_from").alias("cliente_valido_desde"))


def customer_version_counts(clientes: DataFrame) -> DataFrame:
    """Per ingestion day: new customers and tracked-column changes by column."""
    events = change_events(customer_states(clientes), "cliente_id", "_ingestion_date",
                           CUSTOMER_TRACKED)
    return (events.groupBy(F.col("_ingestion_date").alias("ingestion_date"), "change")
            .agg(F.count(F.lit(1)).alias("customers")))


def product_states(produtos: DataFrame) -> DataFrame:
    per_day = dedup_latest(produtos, ["produto_id", "_ingestion_date"])
    return staging.clean_products(per_day, keep=("_ingestion_date",)).select(
        "produto_id", "preco_tabela", "ativo", "_ingestion_date")


def product_price_history(produtos: DataFrame) -> DataFrame:
    """Type-2 history of list price and active flag over the daily catalogue snapshots."""
    history = scd2_replay(product_states(produtos), "produto_id", "_ingestion_date",
                          PRODUCT_TRACKED, F.col("_ingestion_date"), id_column=None)
    return history.select("produto_id", "preco_tabela", "ativo", "valid_from", "valid_to")


def empty_customer_history(spark: SparkSession) -> DataFrame:
    schema = T.StructType([
        T.StructField("cliente_id", T.LongType()), T.StructField("nome", T.StringType()),
        T.StructField("cpf", T.StringType()), T.StructField("email", T.StringType()),
        T.StructField("cidade", T.StringType()), T.StructField("estado", T.StringType()),
        T.StructField("data_cadastro", T.DateType()), T.StructField("segmento", T.StringType()),
        T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
        T.StructField("version_id", T.StringType())])
    return spark.createDataFrame([], schema)


def snapshot_day(history: DataFrame, clientes_day: DataFrame, day: dt.date) -> DataFrame:
    """Apply one ingestion day's customer snapshot to the history."""
    batch = staging.clean_customers(
        dedup_latest(clientes_day, ["cliente_id"], ["_ingestion_date", "data_cadastro"]))
    return scd2_apply(history, batch, "cliente_id", CUSTOMER_TRACKED,
                      day_start_utc(F.lit(day)))


def snapshot_customers_incremental(spark: SparkSession, clientes: DataFrame, state_root: str,
                                   days: list[dt.date] | None = None,
                                   backfill: bool = False) -> DataFrame:
    """Persisted daily snapshots: apply each not-yet-applied day in ascending order.

    Every applied day is committed as a new version named by the day, so a rerun skips days
    already applied and a restart resumes at the first unapplied day.  With ``backfill`` an
    empty history is built by one replay over all days (the same history) and committed
    under the latest day.
    """
    table = VersionedTable(spark, state_root)
    done = table.latest()
    if backfill and done is None:
        last = clientes.agg(F.max("_ingestion_date")).first()[0]
        if last is not None:
            return table.write(customer_history(clientes).select(*HISTORY_COLUMNS), last.isoformat())
    history = table.read() if done else empty_customer_history(spark)
    if days is None:
        days = sorted(r[0] for r in clientes.select("_ingestion_date").distinct().collect())
    for day in days:
        if done is not None and day.isoformat() <= done:
            continue
        day_rows = clientes.where(F.col("_ingestion_date") == F.lit(day))
        history = table.write(snapshot_day(history, day_rows, day).select(*HISTORY_COLUMNS),
                              day.isoformat())
        done = day.isoformat()
    return history


def replay_customers(spark: SparkSession, clientes: DataFrame, state_root: str,
                     first: dt.date) -> None:
    """Rebuild the history from the day ``first`` on, starting from the version before it.

    ``clientes`` holds all rows of these days that have arrived so far.
    """
    table = VersionedTable(spark, state_root)
    before = [name for name in table.versions() if name < first.isoformat()]
    history = table.read(before[-1]) if before else empty_customer_history(spark)
    later = clientes.where(F.col("_ingestion_date") >= F.lit(first))
    for day in sorted(r[0] for r in later.select("_ingestion_date").distinct().collect()):
        rows = later.where(F.col("_ingestion_date") == F.lit(day))
        history = table.write(snapshot_day(history, rows, day).select(*HISTORY_COLUMNS), day.isoformat())


# -- jobs ---------------------------------------------------------------------------------


def snapshot_customer_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    clientes = read_table(spark, tables_dir, "clientes")
    return snapshot_customers_incremental(spark, clientes, new_run_dir(spark, "customer_history"))


def dim_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sinks.publish(dim_customers(customer_history(read_table(spark, tables_dir, "clientes"))), "dim_clientes")


def customer_version_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_version_counts(read_table(spark, tables_dir, "clientes"))


def product_price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_price_history(read_table(spark, tables_dir, "produtos"))
