"""Writing raw and published tables.

* ``stamp_ingestion`` adds the audit columns; the caller passes one day and run id for the
  whole run, so a run crossing midnight still lands in one day.
* ``land_files`` writes a batch under ``<landing>/<table>/dt=<day>/run_id=<run>/`` with a
  bounded number of rows per file.
* ``load_day`` loads a batch as its day's partition of a raw table, replacing only that day
  (dynamic partition overwrite), so reloading a day never duplicates it.
* ``load_append`` appends to an unpartitioned table; appending is not idempotent.
* ``archive_pages`` keeps fetched pages under a date prefix; a failure only warns.
* ``materialize`` publishes a result as a view or as a replaced, optionally partitioned and
  clustered, table.

Row counts of each write are observed on the write itself (``DataFrame.observe``), so
reporting them costs no extra pass.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feira.session import work_dir
from feira.sources.versions import VersionedTable

log = logging.getLogger(__name__)

ROWS_PER_FILE = 200_000


def new_run_id() -> str:
    """A fresh 12-hex-character run id."""
    return uuid.uuid4().hex[:12]


def new_version_name() -> str:
    """A name that sorts after those made before it."""
    return f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}-{new_run_id()}"


def stamp_ingestion(df: DataFrame, ingestion_date: dt.date | str, run_id: str) -> DataFrame:
    if isinstance(ingestion_date, str):
        ingestion_date = dt.date.fromisoformat(ingestion_date)
    return df.withColumns({"_ingestion_date": F.lit(ingestion_date),
                           "_ingestion_run_id": F.lit(run_id)})


def _observed_write(df: DataFrame, name: str):
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def land_files(df: DataFrame, landing_root: str, table: str, day: dt.date | str, run_id: str,
               rows_per_file: int = ROWS_PER_FILE) -> dict:
    """Write one run's batch under its day and run prefix; a rerun of the run replaces it."""
    path = f"{landing_root.rstrip('/')}/{table}/dt={day}/run_id={run_id}"
    observed, obs = _observed_write(df, f"land_{table}")
    observed.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return {"table": table, "path": path, "run_id": run_id, "rows": obs.get.get("rows", 0)}


def load_day(df: DataFrame, table_root: str, partition: str = "_ingestion_date",
             rows_per_file: int = ROWS_PER_FILE, day: dt.date | str | None = None) -> dict:
    """Replace the day partitions present in ``df`` and leave every other day untouched.

    With ``day``, the batch is that day's whole extract: without rows, it empties the day.

    No shuffle: every input task writes its own files (at most ``rows_per_file`` rows each)
    into the day folders it holds, so a day of any size is written by many tasks in parallel.
    """
    observed, obs = _observed_write(df, "load_day")
    (observed.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", rows_per_file)
     .partitionBy(partition).parquet(table_root))
    rows = obs.get.get("rows", 0)
    if day is not None and not rows:
        df.limit(0).drop(partition).write.mode("overwrite").parquet(f"{table_root}/{partition}={day}")
    return {"path": table_root, "rows": rows}


def load_append(df: DataFrame, table_root: str, mode: str = "append") -> dict:
    observed, obs = _observed_write(df, "load_append")
    observed.write.mode(mode).parquet(table_root)
    return {"path": table_root, "rows": obs.get.get("rows", 0)}


def archive_pages(pages: DataFrame, archive_root: str) -> bool:
    """Keep pages under ``archive_date=<day>`` prefixes, replacing a re-archived day.

    Returns False (and logs a warning) instead of failing the run when the archive write fails.
    """
    try:
        (pages.withColumn("archive_date", F.to_date("fetched_at"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("archive_date")
         .parquet(archive_root))
        return True
    except Exception as exc:
        log.warning("archiving pages to %s failed: %s", archive_root, exc)
        return False


def materialize(spark: SparkSession, df: DataFrame, name: str, root: str | None = None,
                version: str | None = None, partition_by: list[str] | None = None,
                cluster_by: list[str] | None = None) -> DataFrame:
    """Publish ``df``: a temporary view when ``root`` is None, else a replaced table.

    A replaced table is written as a new version under ``root`` (readers of the previous one
    are never broken) and also registered as a temporary view called ``name``.  Versions are read
    in the order of their names; the default name is the time of writing.
    """
    if root is None:
        df.createOrReplaceTempView(name)
        return df
    table = VersionedTable(spark, root)
    out = table.write(df, version or new_version_name(), partition_by=partition_by,
                      sort_within=cluster_by)
    out.createOrReplaceTempView(name)
    return out


def published_root(spark: SparkSession) -> str:
    """The shared folder that holds the published tables."""
    return f"{work_dir(spark)}/feira/published"


def publish(df: DataFrame, name: str) -> DataFrame:
    """Replaces the published table ``name`` by ``df`` and returns it as stored."""
    return materialize(df.sparkSession, df, name, f"{published_root(df.sparkSession)}/{name}")


def key_range_predicates(key: str, low: int, high: int, pieces: int) -> list[str]:
    """SQL predicates splitting ``key`` into contiguous ranges, plus one piece for NULL keys.

    Together they cover every row exactly once, whatever the number of pieces.
    """
    pieces = max(1, pieces)
    span = high - low + 1
    bounds = [low + (span * i) // pieces for i in range(pieces + 1)]
    preds = []
    for i in range(pieces):
        lo, hi = bounds[i], bounds[i + 1]
        if lo >= hi:
            continue
        if i == 0:
            preds.append(f"{key} < {hi}")
        elif i == pieces - 1:
            preds.append(f"{key} >= {lo}")
        else:
            preds.append(f"{key} >= {lo} AND {key} < {hi}")
    if len(preds) == 1:
        preds = [f"{key} IS NOT NULL"]
    preds.append(f"{key} IS NULL")
    return preds


def extract_table(spark: SparkSession, source: DataFrame | dict, key: str, pieces: int = 8,
                  fetch_size: int = 10_000, schema=None) -> DataFrame:
    """Read a whole source table in parallel key-range pieces, every row exactly once.

    ``source`` is either JDBC options (``url``, ``dbtable`` and driver properties), read with
    one predicate per piece and ``fetchsize`` bounding the rows held per fetch, or a DataFrame
    over a file table, where each piece becomes a filtered scan.
    """
    if isinstance(source, dict):
        options = dict(source)
        url, table = options.pop("url"), options.pop("dbtable")
        bounds = (spark.read.format("jdbc").option("url", url)
                  .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
                  .options(**options).load().first())
        lo, hi = bounds[0], bounds[1]
        preds = key_range_predicates(key, lo, hi, pieces) if lo is not None else ["1 = 1"]
        props = {**options, "fetchsize": str(fetch_size)}
        return spark.read.jdbc(url, table, predicates=preds, properties=props)
    bounds = source.agg(F.min(key), F.max(key)).first()
    if bounds[0] is None:
        return source
    preds = key_range_predicates(key, int(bounds[0]), int(bounds[1]), pieces)
    frames = [source.where(p) for p in preds]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
