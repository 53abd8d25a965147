import random
import re

import pytest

from feira.llm import jaccard_join

from tests.llm.conftest import prose


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower() if (text or "").isascii() else text)
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def components(rows, n, percent):
    sets, low = [shingles(t, n) for _, t in rows], [i for i in range(len(rows))]

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                x, y = sorted((root(i), root(j)))
                low[y] = x
    return {rows[i][0]: (len(sets[i]), rows[root(i)][0]) for i in range(len(rows))}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_components_match_all_pairs(spark, words, percent):
    rng, texts = random.Random(5), [None, "", "  \n", "a", "A", "b a", "x y z w v", "X y z w v"]
    for base in range(6):  # copies with more and more words changed, so that links form chains
        text = prose(base, 60 + 40 * base).split()
        for _ in range(20):
            text = [w if rng.random() > 0.01 else f"w{rng.random()}" for w in text]
            texts.append(" ".join(text))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in
             jaccard_join.near_duplicates(docs, words, percent).collect()}
    assert found == components(rows, words, percent)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_no_link_between_short_texts_is_lost(spark, words, percent):
    rng, rows, expected = random.Random(11), [], {}
    for pair in range(0, 12_000, 2):  # words of their own, so that only the two texts can be linked
        text = [f"w{pair}x{i}" for i in range(rng.randint(8, 20))]
        more = text + [f"w{pair}y{i}" for i in range(rng.randint(1, 2))]
        rows += [(pair, " ".join(text)), (pair + 1, " ".join(more))]
        a, b = shingles(rows[-2][1], words), shingles(rows[-1][1], words)
        expected[pair + 1] = pair if 100 * len(a & b) >= percent * len(a | b) else pair + 1
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs, words, percent).collect()}
    assert {i: found[i] for i in expected} == expected


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 5)
    test_components_match_all_pairs(spark, 3, 90)


def test_keeps_one_of_each_group(odd_docs, no_docs):
    kept = jaccard_join.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {100, 101, 102, 103, 104, 105, 106} <= set(ids) and 107 not in ids
    assert jaccard_join.keep_one_of_each(no_docs).count() == 0


def test_rows_with_missing_or_equal_ids_are_told_apart(spark, odd_docs):
    assert "no id" in [r.text for r in jaccard_join.keep_one_of_each(odd_docs).collect()]
    one, two, other = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(1, one), (2, one + " more"), (2, other), (None, two), (None, two + " more"), (None, "alone"), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = [(r.doc_id, r.text) for r in jaccard_join.keep_one_of_each(docs).collect()]
    assert len(kept) == 5 and {(1, one), (2, other), (None, "alone"), (3, "")} < {*kept}
    assert len({*kept} & {(None, two), (None, two + " more")}) == 1


def test_values_shared_by_the_same_sets_are_compared_once(spark):
    groups = {1: (10, 11, 12), 2: (10, 11, 12), 3: (10, 11, 13), 4: (10, 12), 5: (14, 15, 16)}
    rows = [(value, s, min(s, 14)) for value, sets in groups.items() for s in sets]
    placed = spark.createDataFrame(rows, "value bigint, set bigint, component bigint")
    assert sorted(map(tuple, jaccard_join.open_values(placed, 3).collect())) == [(1, 3), (3, 3)]
    assert sorted(map(tuple, jaccard_join.open_values(placed, 2).collect())) == [(1, 3), (3, 3), (4, 2)]
