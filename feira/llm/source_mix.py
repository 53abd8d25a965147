"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end as a stream of words, cut into equal
blocks.  The schedule's slots are dealt to sources by golden-ratio points mapped through the
cumulative target weights, so every stretch of the schedule holds the sources close to their
weights.  A source's n-th slot takes its n-th block; past the end, its stream starts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.llm.common import running_total, saved, words

#: Relative weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the corpus, and how often a document may be used at most.
VOLUME, MOST_REPEATS = 1.5, 2
BLOCK_WORDS = 1024
GOLDEN = 0.6180339887498949
#: Parts in which the documents of a source, and the slots of the schedule, are ranked.
STREAM_PARTS = 256
SLOTS_PER_PART = 1 << 16


def source_targets(sizes: DataFrame, weights=WEIGHTS, volume: float = VOLUME,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Targets share ``volume`` times all words by weight.  None exceeds ``most_repeats`` times its
    source's size; what it would have had beyond goes to the others by weight.  Sources run out
    in the order of size per weight, so the common level per weight follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return sizes.withColumn("weight", weight) \
        .withColumn("most", most_repeats * F.col("source_size").cast("double")) \
        .withColumn("level", (volume * F.sum("source_size").over(everything) - filled) / open_weight) \
        .withColumn("level", F.max("level").over(everything)) \
        .select("source", "source_size",
                F.least("most", F.col("weight") * F.col("level")).alias("target"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(source, block, slot): which block of which source each slot of the mix takes.

    A source gets as many blocks as its target needs.  Slots beyond that are left out; blocks
    for which the sequence had no slot, a few per source at most, follow at its end.
    """
    spark = targets.sparkSession
    upto = Window.orderBy(F.col("source").asc_nulls_last())
    shares = saved(targets.where("target > 0").select(
        "source", F.ceil(F.round("target") / block_words).alias("blocks"),
        (F.sum("target").over(upto) / F.sum("target").over(Window.partitionBy())).alias("high"),
        ((F.sum("target").over(upto) - F.col("target"))
         / F.sum("target").over(Window.partitionBy())).alias("low")), "shares")
    slots = shares.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    # The point of slot i is the fraction of i * GOLDEN; whole millions of i are reduced first.
    far = F.floor(F.col("id") / 1_000_000) * (1_000_000 * GOLDEN % 1)
    point = (far + F.col("id") % 1_000_000 * GOLDEN) % 1
    dealt = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point")) \
        .join(shares, (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high"))) \
        .select("source", "blocks", "slot", F.floor(F.col("slot") / SLOTS_PER_PART).alias("part"),
                F.lit(1).alias("one"))
    ranked = saved(running_total(saved(dealt, "slots"), "source", "part", ["slot"], "one", "block"),
                   "schedule")
    used = ranked.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("have"))
    missing = shares.join(used, F.col("source").eqNullSafe(F.col("of")), "left") \
        .withColumn("have", F.coalesce("have", F.lit(0))).where("have < blocks") \
        .select("source", F.explode(F.sequence(F.col("have"), F.col("blocks") - 1)).alias("block"),
                F.lit(slots).alias("slot"))
    return ranked.where("block < blocks").select("source", "block", "slot").unionByName(missing)


def shuffle_place(doc_id: Column, text: Column, seed: int) -> Column:
    """What documents of a source are ordered by; the same for rows that repeat."""
    return F.xxhash64(F.lit(seed), doc_id, text)


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        source_column: str = "source", weights=WEIGHTS, block_words: int = BLOCK_WORDS,
        seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the pieces of them that the mix takes.

    The first has ``doc_id, source, size, row, place, source_size, target``; the second, in the order
    of ``slot``, has ``slot, row, first_word, n_words``.  A document without words, or with NULL
    text, has size 0 and no piece.  NULL is a source of its own.  Repeated rows count each.
    The same documents and seed give the same mix.  An empty corpus gives an empty mix.
    """
    plain = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                        F.col(text_column).alias("text"))
    sized = saved(plain.select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
        shuffle_place(F.col("doc_id"), F.col("text"), seed).alias("place"))
        .withColumn("part", F.pmod("place", F.lit(STREAM_PARTS)))
        .withColumn("row", F.monotonically_increasing_id()), "sizes")
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                   weights), "targets")
    placed = running_total(sized, "source", "part", ["place", "doc_id", "row"], "size", "start") \
        .select("doc_id", "source", "size", "row", "place", "start")
    of = targets.select(F.col("source").alias("of"), "source_size", "target")
    placed = saved(placed.join(of, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "streams")
    # Each pass over a source lays its documents one source size further along the stream.
    passes = placed.where("size > 0") \
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)))) \
        .withColumn("begin", F.col("start") + F.col("pass") * F.col("source_size")) \
        .withColumn("end", F.least(F.col("begin") + F.col("size"), F.round("target").cast("long"))) \
        .where("begin < end")
    pieces = passes.withColumn("number", F.explode(F.sequence(
        F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))))
    plan = schedule(targets, block_words).withColumnRenamed("source", "from")
    taken = pieces.join(plan, F.col("source").eqNullSafe(F.col("from"))
                        & (F.col("number") == F.col("block"))) \
        .withColumn("low", F.greatest("begin", F.col("number") * block_words)) \
        .withColumn("high", F.least("end", (F.col("number") + 1) * block_words)) \
        .select("slot", "row", (F.col("low") - F.col("begin")).alias("first_word"),
                (F.col("high") - F.col("low")).alias("n_words"))
    return placed.drop("start"), taken


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Per document: ``doc_id, source, size, place, source_size, target, taken`` (words in the mix)."""
    placed, pieces = mix(docs, **options)
    taken = pieces.groupBy(F.col("row").alias("of")).agg(F.sum("n_words").alias("taken"))
    return placed.join(taken, F.col("row") == F.col("of"), "left") \
        .select("doc_id", "source", "size", "place", "source_size", "target",
                F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source", seed: int = 7) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, rounded to whole documents.

    Only the document at which a source's share ends is taken in part.  Texts without words go.
    """
    times = words_taken(docs, id_column=id_column, text_column=text_column, source_column=source_column,
                        seed=seed).where("taken > 0") \
        .groupBy(F.col("doc_id").alias("of"), F.col("place").alias("at")) \
        .agg(F.max(F.round(F.col("taken") / F.col("size")).cast("int")).alias("times"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"),
                       shuffle_place(F.col(id_column), F.col(text_column), seed).alias("place"))
    return rows.join(times, F.col("id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at"))) \
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")
