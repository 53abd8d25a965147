"""Reading raw tables with their declared schemas.

A table folder holds one ``<name>.parquet`` per table: either a single file or a folder
partitioned by ``_ingestion_date`` as the loaders in ``feira.sources.sinks`` write it.  The same
reader serves both; a day filter becomes a partition filter on the partitioned layout and a
pushed-down row-group filter on a single file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.schemas import RAW_SCHEMAS
from feira.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a raw table with its declared schema (never inferred)."""
    use_utc(spark)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def table_exists(spark: SparkSession, tables_dir: str, name: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def latest_day(df: DataFrame, column: str = "_ingestion_date") -> dt.date | None:
    """The greatest value of a day column: one aggregate row, a single scalar to the driver."""
    return df.agg(F.max(column)).first()[0]


def read_raw_day(df: DataFrame, day: dt.date | str | None = None,
                 column: str = "_ingestion_date") -> DataFrame:
    """The rows of one ingestion day, by default the latest one.

    The comparison is with a literal, so Spark prunes partitions (or row groups) statically.
    """
    if day is None:
        day = latest_day(df, column)
        if day is None:
            return df.where(F.lit(False))
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return df.where(F.col(column) == F.lit(day))
