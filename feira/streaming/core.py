"""Stream sources and a run-to-completion helper."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feira.session import use_utc
from feira.sources.upsert_table import _fs


def stream_source(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over a folder of arriving files, or over one Parquet file."""
    use_utc(spark)
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_completion(stream: DataFrame, process: Callable[[DataFrame, int], None],
                      checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, checkpointing progress.

    A restart with the same checkpoint resumes after the last committed batch.  Streams keep no state,
    so each batch is planned like any other table, by the sizes found on the way.
    """
    def planned(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        process(batch, batch_id)

    query = (stream.writeStream.outputMode(output_mode).foreachBatch(planned)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
