"""Spark session settings and the shared work folder.

Every timestamp in the data is a UTC instant, so jobs run with the session time zone pinned to
UTC.  Jobs that persist intermediate tables (incremental merges, history, streaming state)
write them under the folder the cluster names in ``spark.checkpoint.dir``; a shared
filesystem is required there so that lost executors can be replaced without losing work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Shuffle partitions that adaptive execution starts from, as a multiple of the usual number.
FINER = 10


def build_session(master: str | None = None, app_name: str = "feira",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, deal shuffled rows finely and, in local mode, list files on the driver.

    Dates of timestamps are UTC calendar days.  Spark lists tables with more than a few dozen
    partition folders through a distributed job, which on a cluster spreads the load over the
    file system but in local mode only adds hundreds of scheduling round trips; there the
    listing stays on the driver.

    Adaptive execution joins small shuffle partitions but cannot part large ones.  It therefore
    starts from more of them, so that a task's memory does not grow with the tables.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(FIRST_PARTITIONS, None) is None:
        spark.conf.set(FIRST_PARTITIONS, str(FINER * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    if spark.sparkContext.master.startswith("local") and spark.conf.get(key, "32") == "32":
        spark.conf.set(key, "100000")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for persisted intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without that setting gets a
    fresh temporary folder (as in tests); a cluster session without it is a configuration error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="feira-work-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


#: Run folders named by this process, the only ones it may delete.
_run_dirs: set[str] = set()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work folder for one run of one job."""
    path = f"{work_dir(spark)}/feira/{name}/{uuid.uuid4().hex}"
    _run_dirs.add(path)
    return path


def delete_run_dir(spark: SparkSession, path: str) -> None:
    """Deletes a folder that ``new_run_dir`` named in this process, once nothing reads it any more."""
    if path not in _run_dirs:
        raise ValueError(f"{path} is not a folder of this run")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _run_dirs.discard(path)
