"""Prepares a corpus for training: from raw documents to token ids.

Each stage works on everything its predecessor kept, and its result is written as Parquet before
the next one starts, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm import bpe, exact_dedup, jaccard_join, quality_rules, source_mix
from feira.llm.jobs import VOCABULARY
from feira.session import new_run_dir


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality_rules.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    index = f"corpus_digests_{uuid.uuid4().hex}"
    exact_dedup.create_index(spark, index)
    return exact_dedup.keep_new(docs, index)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.keep_one_of_each(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources by weight takes them."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers."""
    to_ids, _ = bpe.codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return docs.select("doc_id", "source", to_ids("text").alias("token_ids")) \
        .withColumn("n_tokens", bpe.token_count(F.col("token_ids")))


STAGES = [
    ("quality rules", drop_junk),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in the folder ``sf_dir``."""
    docs, path = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
