"""Daily customer snapshots as a stream feeding the type-2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.plans.history import replay_customers
from feira.schemas import CLIENTES
from feira.sources.versions import VersionedTable
from feira.streaming.core import run_to_completion, stream_source


def stream_customer_snapshot(spark: SparkSession, source: str, root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply each arriving ingestion day to the customer history, days ascending.

    Rows are kept as they arrive, by batch, and the history is rebuilt from the first day that a
    batch touches.  A day may therefore arrive in parts, late or again; a replayed batch replaces
    its rows and gives the same history.
    """
    state, landed = f"{root}/history", f"{root}/landed"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landed}/batch={batch_id}")
        first = batch.agg(F.min("_ingestion_date")).first()[0]
        if first is not None:
            replay_customers(spark, spark.read.parquet(landed).select(*CLIENTES.fieldNames()), state, first)

    clientes = stream_source(spark, source, CLIENTES, max_files_per_trigger)
    run_to_completion(clientes, process, f"{root}/checkpoint", "append")
    return VersionedTable(spark, state).read()
