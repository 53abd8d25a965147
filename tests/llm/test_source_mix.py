import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from feira.llm import source_mix


def filled(sizes, weights=(5, 2, 1)):
    """Targets found by giving out the volume again and again until no source has too much."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = 1.5 * sum(sizes.values()), set()
    while True:
        rest = total - sum(2 * sizes[s] for s in capped)
        share = {s: 2 * sizes[s] if s in capped else
                 rest * weight[s] / sum(weight[x] for x in names if x not in capped) for s in names}
        over = {s for s in names if share[s] > 2 * sizes[s] + 1e-9}
        if not over:
            return share
        capped |= over


def test_targets_and_words_taken(spark, odd_docs, odd_rows):
    sizes = Counter()
    for _, text, source in odd_rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    expected = filled(sizes)
    rows = source_mix.words_taken(odd_docs, block_words=16).collect()
    assert len(rows) == len(odd_rows)
    taken = defaultdict(int)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert abs(row.target - expected[row.source]) < 1e-6
        assert 0 <= row.taken <= 2 * row.size
        taken[row.source] += row.taken
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)


def test_every_stretch_of_the_schedule_is_near_the_weights(spark):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), F.lit(50)).alias("text"),
                                   F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    placed, pieces = source_mix.mix(docs, block_words=50)
    of = placed.select("row", "source", "target")
    slots = pieces.join(of, "row").groupBy("slot", "source").count().orderBy("slot").collect()
    share = Counter(r.source for r in slots[200:400])
    assert abs(share["s0"] / 200 - 4 / 9) < 0.05 and abs(share["s2"] / 200 - 5 / 27) < 0.05


def test_reruns_agree_and_empty_corpus_is_empty(spark, odd_docs, no_docs):
    def run(docs):
        return sorted(map(str, source_mix.words_taken(docs, block_words=8).collect()))

    assert run(odd_docs) == run(odd_docs.repartition(5))
    assert run(no_docs) == []
