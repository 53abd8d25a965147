"""Copy-on-write versions of a table under one folder.

Parquet has no in-place merge, and overwriting a path that the same job reads deletes its
input.  A stateful job (incremental merge, type-2 history, streaming state) therefore writes
each new state as a new version folder ``<root>/v=<name>`` and reads the latest committed one.
A version is committed once Spark's job commit has written its ``_SUCCESS`` marker, so a run
killed mid-write leaves an uncommitted folder that readers ignore, and a restart redoes only
that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tasks that write a partitioned table, as a multiple of the shuffle partitions.
SORTED_SHARES = 4


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        return f"{self.root}/v={name}"

    def versions(self) -> list[str]:
        """Committed version names, in ascending order."""
        root = self._path(self.root)
        if not self._fs.exists(root):
            return []
        names = []
        for status in self._fs.listStatus(root):
            base = status.getPath().getName()
            if base.startswith("v=") and self._fs.exists(self._path(f"{self.root}/{base}/_SUCCESS")):
                names.append(base[2:])
        return sorted(names)

    def latest(self) -> str | None:
        names = self.versions()
        return names[-1] if names else None

    def read(self, name: str | None = None) -> DataFrame | None:
        name = name or self.latest()
        if name is None:
            return None
        return self.spark.read.parquet(self.path(name))

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None, spread_by: list[str] | None = None,
              max_records_per_file: int | None = None) -> DataFrame:
        """Write ``df`` as version ``name`` and return the committed version read back.

        Rows of one partition value are dealt to tasks by ``sort_within`` and then by ``spread_by``;
        without either, they all go to one task.
        """
        if partition_by:
            # Range partitioning spreads a large partition value over several tasks, which sort their rows in memory.
            width = SORTED_SHARES * int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            df = df.repartitionByRange(width, *dict.fromkeys(partition_by + (sort_within or []) + (spread_by or [])))
        if sort_within:
            df = df.sortWithinPartitions(*((partition_by or []) + sort_within))
        writer = df.write.mode("overwrite")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))
