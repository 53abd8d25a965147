"""The operators applied to whole tables of a folder, with production parameters.

Every job is a function of ``(spark, tables_dir)`` and returns one row per document or page.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.llm import (
    bpe, centroids, exact_dedup, jaccard_join, language_id, license_scan, quality_rules, repeated_spans, sharding,
    source_mix, url_filter, warc,
)
from feira.session import new_run_dir

#: Vocabulary in the folder TOKENIZER_DIR that documents are encoded with.
VOCABULARY = "word_bpe_49k.json"

URL_RULES = [
    url_filter.UrlRule("allow", "com"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the one that stays for its text, admitted to a new digest index."""
    index = f"text_digests_{uuid.uuid4().hex}"
    exact_dedup.create_index(spark, index)
    verdicts = exact_dedup.admit(_table(spark, tables_dir, "documents"), index)
    return verdicts.select("doc_id", "keep_id", "group_size", "kept",
                           F.lower(F.hex("digest")).alias("text_sha256"))


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(rows, "doc_id", shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measures of every document, and whether the rules keep it."""
    docs = _table(spark, tables_dir, "documents")
    order = quality_rules.cascade_order(docs)
    found = docs.select("doc_id", *[value.alias(name) for name, value
                                    in quality_rules.measures(F.col("text")).items()])
    by_name = {name: F.col(name) for name in found.columns}
    base = quality_rules.RULES["few_words"](by_name) | quality_rules.RULES["repeated_words"](by_name)
    rejected_by = quality_rules.first_rejection(by_name, order)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", base.alias("base_failed"),
                        rejected_by.isNull().alias("kept"), rejected_by.alias("rejected_by"))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return source_mix.words_taken(_table(spark, tables_dir, "documents")) \
        .select("doc_id", "size", "source_size", "target", "taken")


def encoding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    encode, decode = bpe.codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = _table(spark, tables_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", bpe.token_count(F.col("ids")).alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(decode("ids"), 256).alias("decoded_sha256"))


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    out = language_id.held_out(F.col("doc_id"))
    samples = language_id.sample_by_language(docs.where(~out))
    identify = language_id.identifier(spark, samples)
    return docs.select("doc_id", out.alias("held_out"), identify("text").alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block the URL of every page."""
    return url_filter.classify(_table(spark, tables_dir, "pages"), URL_RULES)


def page_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page and lists the records as read back from the archives."""
    path = new_run_dir(spark, "llm/archive")
    warc.write_archive(_table(spark, tables_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur again somewhere."""
    found = repeated_spans.remove_repeats(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"),
                        F.coalesce(F.sha2("kept", 256), "text_sha256").alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.near_duplicates(_table(spark, tables_dir, "documents"), words=3, percent=90)


def license_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, and where phrases that mark it as licensed stand."""
    found = license_scan.scan(_table(spark, tables_dir, "documents"))
    marks = F.filter("found", lambda m: m["label"].isin([n.label for n in license_scan.PHRASES]))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda m: m["label"]))), ",")

    starts = F.transform("marks", lambda m: m["start"].cast("long"))
    return found.withColumn("marks", marks).select(
        "doc_id", "n_words", F.size("marks").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.col("marks")).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: m["share"])), F.lit(0.0)).alias("score"))


def vector_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with how tight its cluster and the whole grouping are."""
    members, found = centroids.clusters(_table(spark, tables_dir, "embeddings"))
    total = F.sum("cluster_inertia").over(Window.partitionBy())  # one row per centroid
    described = found.select("cluster", "centroid_sha256", F.col("cluster_inertia").try_cast("long"),
                             total.try_cast("long").alias("inertia"))
    return members.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
