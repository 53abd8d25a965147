"""A partitioned Parquet table kept current by key-based upserts.

``upsert(batch)`` replaces every row whose key appears in the batch (a key may own several rows,
for example all orders of one API page; NULL key values match each other) and inserts the rest.

A batch is appended as it is, so an upsert writes about as much as it brings, however many
partitions its keys lie in.  Readers merge: of each key, the rows of its newest batch count.  Once
the batches hold half as many bytes as the partitioned base, both are written as a new base.

Every batch and every base is a folder of its own that counts from the moment its write is
committed, and no file is ever replaced.  A write that stops half way leaves the table as it was,
and replaying a batch brings the same rows again.  Older bases, and batches up to the current
base, stay for readers that still use them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.session import use_utc
from feira.sources.versions import VersionedTable

BATCH = "_batch"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


class UpsertTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 partition: str, cluster_by: Sequence[str] = (), rows_per_file: int = 1_000_000):
        use_utc(spark)
        self.spark, self.schema, self.keys = spark, schema, list(keys)
        self.partition, self.cluster_by, self.rows_per_file = partition, list(cluster_by), rows_per_file
        self.bases = VersionedTable(spark, f"{path.rstrip('/')}/base")
        self.batches = VersionedTable(spark, f"{path.rstrip('/')}/batches")

    def _later_batches(self) -> list[str]:
        """Paths of the batches that the current base does not hold yet."""
        base = self.bases.latest() or ""
        return [self.batches.path(name) for name in self.batches.versions() if name > base]

    def read(self) -> DataFrame | None:
        """The table as of now; later upserts do not change what was read."""
        base, batches = self.bases.latest(), self._later_batches()
        if base is None:
            return None
        table = self.spark.read.schema(self.schema).parquet(self.bases.path(base)) \
            .select(*self.schema.fieldNames())
        if not batches:
            return table
        changes = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])) \
            .parquet(*batches)
        newest = changes.groupBy(*[F.col(k).alias(f"_key_{k}") for k in self.keys]) \
            .agg(F.max(BATCH).alias("_newest"))
        same_key = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in self.keys]
        current = changes.join(newest, [*same_key, F.col(BATCH) == F.col("_newest")], "left_semi")
        return table.join(newest, same_key, "left_anti").unionByName(current.drop(BATCH))

    def _next_number(self) -> int:
        return max(int(table.latest() or 0) for table in (self.bases, self.batches)) + 1

    def replace(self, rows: DataFrame) -> None:
        """Makes ``rows`` the whole table, the only way to remove keys."""
        self._write_base(rows.select(*self.schema.fieldNames()), self._next_number())

    def upsert(self, batch: DataFrame) -> None:
        number = self._next_number()
        batch = batch.select(*self.schema.fieldNames())
        if self.bases.latest() is None:
            self._write_base(batch, number)
            return
        self.batches.write(batch.withColumn(BATCH, F.lit(number).cast("long")), f"{number:012d}",
                           sort_within=[self.partition, *self.cluster_by])
        if 2 * sum(map(self._size, self._later_batches())) > self._size(self.bases.path(self.bases.latest())):
            self._write_base(self.read(), number)

    def _write_base(self, rows: DataFrame, number: int) -> None:
        """Busy partitions spread over tasks, quiet ones share a task, and rows are clustered."""
        self.bases.write(rows, f"{number:012d}", partition_by=[self.partition], sort_within=self.cluster_by,
                         spread_by=self.keys, max_records_per_file=self.rows_per_file)

    def _size(self, path: str) -> int:
        fs, jpath = _fs(self.spark, path)
        return fs.getContentSummary(jpath).getLength()
