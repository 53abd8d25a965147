"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by SHA-256 digest, one row per text ever admitted.  A
new batch is reduced to its distinct digests, which are merge-joined against the index without
moving it; texts the index lacks are appended.  Only digests and ids are shuffled, never texts,
and copies are combined before the shuffle, so a text that fills a third of the batch costs one
row per task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.common import saved

INDEX_SCHEMA = "digest binary, keep_id bigint, batch string"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8; NULL counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def create_index(spark: SparkSession, table: str, buckets: int | None = None,
                 path: str | None = None) -> None:
    """Creates the empty index ``table``, or attaches the one that already lies at ``path``.

    ``buckets`` defaults to the session's shuffle partitions and stays fixed for the index.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    location = f"LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({INDEX_SCHEMA}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS {location}")


def admit(docs: DataFrame, table: str, id_column: str = "doc_id",
          text_column: str = "text", batch_id: str | None = None) -> DataFrame:
    """Appends the new texts of ``docs`` to the index; returns one verdict per document.

    The index notes ``batch_id`` with every text.  If a job stops after its texts were admitted but
    before its result was saved, it can be repeated under the same ``batch_id`` with the same
    verdicts.  Without one, a repeated batch finds all its texts in the index and keeps none.

    Columns: the id, ``keep_id`` (id of the document that stays for this text), ``group_size``
    (copies within ``docs``), ``kept`` and ``digest``.  Among equal texts of a batch the largest
    id stays.  A text that the index already holds keeps its earlier document, and no copy in
    ``docs`` stays.  NULL texts equal the empty text.  A NULL id stays only in a group that has
    no other; rows that repeat both id and text get the same verdict.  No documents, no verdicts.
    """
    spark = docs.sparkSession
    buckets = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").first()[1]
    slim = saved(docs.select(F.col(id_column).alias("doc_id"),
                             text_digest(F.col(text_column)).alias("digest")), "digests")
    batch = slim.groupBy("digest").agg(F.max("doc_id").alias("new_id"),
                                       F.count("*").alias("group_size"))
    batch_id = batch_id or uuid.uuid4().hex
    index = spark.table(table)
    before, again = index.where(F.col("batch") != batch_id), index.where(F.col("batch") == batch_id)
    fresh = saved(batch.join(before.hint("merge"), "digest", "left_anti"), "new_digests")
    known = batch.join(before.hint("merge"), "digest") \
        .select("digest", "keep_id", "group_size", F.lit(False).alias("fresh"))
    groups = saved(fresh.select("digest", F.col("new_id").alias("keep_id"), "group_size",
                                F.lit(True).alias("fresh")).unionByName(known), "groups")
    fresh.join(again.hint("merge"), "digest", "left_anti") \
        .select("digest", F.col("new_id").alias("keep_id"), F.lit(batch_id).alias("batch")) \
        .repartition(int(buckets), "digest") \
        .write.mode("append").format("parquet") \
        .bucketBy(int(buckets), "digest").sortBy("digest").saveAsTable(table)
    return slim.join(groups, "digest").select(
        F.col("doc_id").alias(id_column), "keep_id", "group_size",
        (F.col("fresh") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "digest")


def keep_new(docs: DataFrame, table: str, id_column: str = "doc_id",
             text_column: str = "text", batch_id: str | None = None) -> DataFrame:
    """The rows of ``docs`` that stay, one for each text the index did not hold yet.

    A batch can be repeated under its ``batch_id``, as in ``admit``.
    """
    stay = admit(docs, table, id_column, text_column, batch_id).where("kept") \
        .select(F.struct(F.col(id_column).alias("id"), "digest").alias("key")).distinct()
    marked = docs.select(F.struct("*").alias("row"), F.struct(
        F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("digest")).alias("key"))
    # One key for both steps, so that rows are shuffled once.
    return marked.join(stay, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
