"""Keep the newest row per key.

The newest row is the greatest by the given ordering columns, then by every remaining column
in table order, each descending with NULLs last.  Ties on all columns are exact copies, so the
result never depends on input order or partitioning.

The operator is an aggregation, ``max(struct(order..., rest...))`` per key, not a window:
Spark combines rows map-side before the shuffle, so a key repeated millions of times (a hot
account, a batch of re-sent copies) costs one row per map task instead of landing whole in
one reducer.  Struct comparison puts NULL below any value, which is exactly "descending, NULLs
last" under ``max``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PACK = "__newest"


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str] = (),
                 drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the greatest by ``order`` then by the remaining columns."""
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias(_PACK)
    newest = df.groupBy(*keys).agg(packed)
    return newest.select(*[F.col(c) if c in keys else F.col(f"{_PACK}.{c}").alias(c)
                           for c in df.columns])


def newest_per_key_and_group(df: DataFrame, keys: Sequence[str], group: Sequence[str],
                             order: Sequence[str] = ()) -> DataFrame:
    """``dedup_latest`` within each value of ``group`` (for example one row per key and day)."""
    return dedup_latest(df, list(keys) + list(group), order)
