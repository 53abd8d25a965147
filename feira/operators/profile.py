"""Profiling operators: NULL counts and repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, table_name: str, day: Column) -> DataFrame:
    """Per day and column: rows and NULL rows, in one aggregation over the table.

    Output: table_name, column_name, ingestion_date, rows, nulls.
    """
    cols = df.columns
    agg = df.groupBy(day.alias("ingestion_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("nulls"))
        for i, c in enumerate(cols)]))
    return (agg.select("ingestion_date", "rows", stacked.alias("s"))
            .select(F.lit(table_name).alias("table_name"), "s.column_name", "ingestion_date",
                    F.col("rows").cast("bigint").alias("rows"), "s.nulls"))


def duplicate_rows(df: DataFrame, table_name: str, day: str = "_ingestion_date") -> DataFrame:
    """Per day: rows, distinct rows, rows repeated, and extra copies.

    Rows are equal when every column is equal, NULL equal to NULL: grouping by all columns
    does exactly that, and the per-copy counts are combined map-side first.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (copies.groupBy(F.col(day).alias("ingestion_date"))
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_if(F.col("copies") > 1).alias("duplicated_groups"))
            .select(F.lit(table_name).alias("table_name"), "ingestion_date",
                    F.col("rows").cast("bigint").alias("rows"),
                    F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
                    F.col("duplicated_groups").cast("bigint").alias("duplicated_groups"),
                    (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("extra_copies")))
