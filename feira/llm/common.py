"""What several corpus operators share: words, saved intermediate tables and running totals."""

from __future__ import annotations

import functools
import shutil
import tempfile
import weakref
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.session import delete_run_dir, new_run_dir

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, return.
WORD_BREAKS = " \t\n\x0b\f\r"


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the Python workers, so that executors need no installed copy.

    Workers import it like any module and can keep what they build (vocabularies, automata) from
    one task to the next.
    """
    _ship_package(spark.sparkContext)


@functools.lru_cache(maxsize=1)
def _ship_package(context: SparkContext) -> None:
    package = Path(__file__).parents[1]
    folder = tempfile.mkdtemp(prefix="feira-package-")
    context.addPyFile(shutil.make_archive(f"{folder}/{package.name}", "zip", package.parent, package.name))


def in_slices(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column``, to bound a task's memory."""
    for batch in batches:
        start, total = 0, 0
        for row, value in enumerate(batch.column(column)):
            length = len(value.as_buffer()) if value.is_valid else 0
            if total + length > size and row > start:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += length
        yield batch.slice(start)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text; an empty array for NULL or white space alone."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(WORD_BREAKS))
    return F.when(trimmed == "", F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, r"[ \t-\r]+"))


#: Settings under which tables are saved: shuffle files go as soon as a table is written, and Python
#: workers get small batches, also of long texts.
SPARING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
           "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}
_saved_at: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the cluster's shared work folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation of what came
    before, and values such as row numbers stay the same in every later use.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, f"llm/{name}")
    before = {key: spark.conf.get(key) for key in SPARING}
    try:
        for key, value in SPARING.items():
            spark.conf.set(key, value)
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    table = spark.read.schema(rows.schema).parquet(path)
    _saved_at[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes saved tables of this run that no later step reads."""
    for table in tables:
        delete_run_dir(table.sparkSession, _saved_at.pop(table))


def running_total(rows: DataFrame, group: str, cell: str, order: list[str], value: str,
                  into: str) -> DataFrame:
    """Adds ``into``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows of a group are ordered by ``cell``, then by ``order``.  A group may hold most of the
    table: the sums run within cells, and only one total per cell is summed across them.
    ``rows`` is read twice, so it should be a saved table.
    """
    earlier = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(group, cell).agg(F.sum(value).alias("_total")).select(
        F.col(group).alias("_group"), F.col(cell).alias("_cell"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, cell).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0))) \
        .join(cells, F.col(group).eqNullSafe(F.col("_group")) & (F.col(cell) == F.col("_cell"))) \
        .withColumn(into, F.col("_before") + F.col("_within")) \
        .drop("_group", "_cell", "_before", "_within")
