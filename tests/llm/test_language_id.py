import random

from feira.llm import language_id


def sentence(seed, syllables):
    """Words made up from the syllables of an invented language."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60)))


A, B = ["ka", "to", "mi", "ru", "ne"], ["sch", "ur", "ein", "ge", "to"]


def test_held_out_accuracy(spark):
    rows = [(i, sentence(i, (A, B)[i % 2]), "ab"[i % 2]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    out = language_id.held_out(docs.doc_id)
    identify = language_id.identifier(spark, language_id.sample_by_language(docs.where(~out)))
    found = docs.where(out).select("lang", identify("text").alias("x")).collect()
    assert len(found) > 50 and sum(r.lang == r.x.lang for r in found) >= 0.95 * len(found)
    assert all(0 <= r.x.score <= 1 for r in found)


def test_odd_texts_and_nothing_learned(spark, odd_docs, no_docs):
    identify = language_id.identifier(spark, language_id.sample_by_language(odd_docs))
    for row in odd_docs.select("text", identify("text").alias("x")).collect():
        letters = any(c.isalpha() for c in row.text or "")
        assert (row.x.lang, row.x.score) == (("en", 1.0) if letters else ("und", 0.0))
    nothing = language_id.identifier(spark, language_id.sample_by_language(no_docs))
    assert {r.x.lang for r in odd_docs.select(nothing("text").alias("x")).collect()} == {"und"}


def test_phrases_are_longest_matches():
    parser = language_id.CrossParser({"x": "abcab"})
    text = language_id.symbols("abcabba", parser.table)
    assert round(parser.entropies([text])[0][0] * len(text) / parser.bits[0], 9) == 3  # abcab, b, a
