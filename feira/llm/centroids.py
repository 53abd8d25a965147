"""Centroid clustering of vectors in whole numbers, with distances from lookup tables.

Vectors become whole numbers, of which only some occur in each dimension.  Every round tabulates,
for each dimension, the squared difference between the numbers that occur there and all centroids;
a vector's distances are then sums of looked-up entries.  All arithmetic is exact, so neither the
order of rows nor their split into partitions changes a result.

Tasks send one sum per cluster and dimension.  Only centroids pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.common import saved, ship_package


def whole_numbers(vector: Column, dimensions: int, scale: int) -> Column:
    """``floor(scale * x)`` of every component; NULL unless all ``dimensions`` are finite numbers.

    Numbers too large for a distance to fit 64 bits count as the largest that does fit.
    """
    most = int((2 ** 62 / dimensions) ** 0.5) // 2
    found = F.transform(vector, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * scale, F.lit(float(most))), F.lit(float(-most)))))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(vector) == dimensions) & finite, found)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance; ties go to the smaller number."""
    distances = np.zeros((len(vectors), len(centroids)), np.int64)
    for column, centers in zip(vectors.T, centroids.T):
        occurring, place = np.unique(column, return_inverse=True)
        table = (occurring[:, None] - centers) ** 2
        distances += table[place]
    cluster = distances.argmin(1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def _vectors(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)


def _sums(centroids: np.ndarray):
    """Number and componentwise sum of the vectors that are nearest to each centroid."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            vectors = _vectors(batch, centroids.shape[1])
            cluster, _ = nearest(vectors, centroids)
            order = np.argsort(cluster, kind="stable")
            first = np.flatnonzero(np.diff(cluster[order], prepend=-1))
            if len(first):
                total[cluster[order][first]] += np.add.reduceat(vectors[order], first)
            count += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(count[used]), pa.array([*total[used]], pa.list_(pa.int64()))],
            ["cluster", "count", "total"])
    return sums


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_vectors(batch, centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["id", "cluster", "distance"])
    return assign


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the rounded-down means of their vectors; those without vectors stay."""
    exact = "decimal(38,0)"
    totals = vectors.mapInArrow(_sums(centroids), "cluster int, count bigint, total array<bigint>") \
        .groupBy("cluster").agg(F.sum("count").alias("count"), F.array(*[
            F.sum(F.col("total")[i].cast(exact)) for i in range(centroids.shape[1])]).alias("total"))
    found = centroids.copy()
    for row in totals.collect():  # one row per centroid
        found[row["cluster"]] = [int(x) // row["count"] for x in row["total"]]
    return found


def clusters(rows: DataFrame, count: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256,
             seed: str = "2", id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Groups vectors around ``count`` centroids; returns (members, centroids).

    Members have the id, ``cluster`` and ``distance`` (squared Euclidean); centroids have
    ``cluster``, ``centroid``, ``centroid_sha256``, ``size`` and ``cluster_inertia`` (the sum of its
    members' distances).  Centroids start at the vectors with the smallest SHA-256 of
    ``<seed>:<id>``.  Each round assigns every vector and moves the centroids to the means.

    Vectors of another length, or with a component that is NULL, infinite or not a number, are left
    out.  A vector without an id is grouped but starts no centroid.  Repeated rows count each time,
    and may start several centroids in one place, of which the later ones stay empty.  With fewer
    vectors than ``count`` there are fewer centroids; without any, both results are empty.
    """
    spark = rows.sparkSession
    ship_package(spark)
    vectors = saved(rows.select(F.col(id_column).alias("id"),
                                whole_numbers(F.col(vector_column), dimensions, scale).alias("vector"))
                    .where("vector is not null"), "vectors")
    place = F.sha2(F.concat_ws(":", F.lit(seed), F.col("id").cast("string")), 256)
    start = vectors.where("id is not null").orderBy(place, "vector").limit(count).select("vector").collect()
    centroids = np.array([r["vector"] for r in start], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(start) else 0):
        centroids = moved(vectors, centroids)
    members = saved(vectors.where(F.lit(len(start) > 0))
                    .mapInArrow(_assign(centroids), _member_schema(vectors)), "members")
    sizes = members.groupBy(F.col("cluster").alias("of")).agg(
        F.count("*").alias("size"), F.sum(F.col("distance").cast("decimal(38,0)")).alias("cluster_inertia"))
    described = spark.createDataFrame(
        [(i, c, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
        "cluster int, centroid array<bigint>, centroid_sha256 string")
    return members.withColumnRenamed("id", id_column), \
        described.join(sizes, F.col("cluster") == F.col("of"), "left").drop("of") \
        .fillna(0, ["size"]).withColumn("cluster_inertia", F.coalesce("cluster_inertia", F.lit(0)))


def _member_schema(vectors: DataFrame) -> str:
    return f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance bigint"
