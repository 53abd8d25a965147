"""Type-2 history (slowly changing dimension) operators.

Two forms with the same result:

* ``scd2_apply`` - the incremental step: given the history so far and one snapshot batch taken
  at ``as_of``, close the open version of every key whose tracked columns changed (NULL equal
  to NULL), open a new version for it and for every new key.  Keys absent from the batch stay
  open.  Re-applying a batch at or before the latest ``valid_from`` changes nothing.
* ``scd2_replay`` - the whole history at once from per-(key, day) states: a version opens on a
  key's first day and on every day its tracked columns differ from the day before.  One
  window per key over at most one row per day, so no key can grow a task beyond the number of
  days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_id(key: str, valid_from: str = "valid_from") -> Column:
    """A stable id per (key, valid_from)."""
    return F.sha2(F.concat_ws("|", F.col(key).cast("string"),
                              F.date_format(valid_from, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")), 256)


def same(columns: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def scd2_apply(history: DataFrame, batch: DataFrame, key: str, tracked: Sequence[str],
               as_of: Column, valid_from: str = "valid_from", valid_to: str = "valid_to",
               id_column: str | None = "version_id") -> DataFrame:
    """Apply one snapshot batch (one row per key) taken at ``as_of`` to a type-2 history."""
    stamp = as_of.cast(history.schema[valid_from].dataType)
    open_ = history.where(F.col(valid_to).isNull())
    closed = history.where(F.col(valid_to).isNotNull())
    j = open_.alias("h").join(batch.alias("b"), F.col(f"h.{key}") == F.col(f"b.{key}"), "full")
    in_batch, in_hist = F.col(f"b.{key}").isNotNull(), F.col(f"h.{key}").isNotNull()
    newer = F.col(f"h.{valid_from}") < stamp
    changes = in_batch & (~in_hist | (~same(tracked, "h", "b") & newer))
    flagged = j.select("*", changes.alias("_changes"), in_hist.alias("_in_hist"))
    cols = history.columns
    still_open = (flagged.where(F.col("_in_hist"))
                  .select(*[F.col(f"h.{c}").alias(c) for c in cols if c != valid_to],
                          F.when(F.col("_changes"), stamp).alias(valid_to)))
    opened = (flagged.where(F.col("_changes"))
              .select(*[F.col(f"b.{c}").alias(c) for c in batch.columns])
              .withColumn(valid_from, stamp)
              .withColumn(valid_to, F.lit(None).cast(history.schema[valid_to].dataType)))
    if id_column:
        opened = opened.withColumn(id_column, version_id(key, valid_from))
    return closed.unionByName(still_open.select(*cols)).unionByName(opened.select(*cols))


def scd2_replay(states: DataFrame, key: str, day: str, tracked: Sequence[str],
                valid_from: Column, id_column: str | None = "version_id") -> DataFrame:
    """History from per-(key, day) states; ``valid_from`` is an expression of ``day``."""
    w = Window.partitionBy(key).orderBy(day)
    first = F.lag(day).over(w).isNull()
    unchanged = F.lit(True)
    for c in tracked:
        unchanged = unchanged & F.col(c).eqNullSafe(F.lag(c).over(w))
    opens = states.withColumn("_opens", first | ~unchanged).where(F.col("_opens")).drop("_opens")
    versions = opens.withColumn("valid_from", valid_from)
    wv = Window.partitionBy(key).orderBy("valid_from")
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(wv)).drop(day)
    if id_column:
        versions = versions.withColumn(id_column, version_id(key))
    return versions


def change_events(states: DataFrame, key: str, day: str, tracked: Sequence[str]) -> DataFrame:
    """Per state row: 'new' on a key's first day, else one row per tracked column that changed."""
    w = Window.partitionBy(key).orderBy(day)
    events = [F.when(F.lag(day).over(w).isNull(), F.array(F.lit("new")))]
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in tracked]))
    return (states.select(key, day, F.coalesce(events[0], changed).alias("changes"))
            .select(key, day, F.explode("changes").alias("change")))
