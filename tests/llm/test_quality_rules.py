import re

from pyspark.sql import functions as F

from feira.llm import quality_rules


def measured(text):
    """The same measures, counted word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    again = {w for w in windows if windows.count(w) > 1} if len(windows) < 2000 else \
        {w for i, w in enumerate(sorted(windows)[1:]) if w == sorted(windows)[i]}
    covered = {i + k for i, w in enumerate(windows) if w in again for k in range(5)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(spark, odd_docs):
    texts = odd_docs.where("text is null or length(text) < 20000")
    extra = spark.createDataFrame([("a b c d e a b c d e f\vg a b c d e",), ("a a a a a a",),
                                   ("a b c d e",), ("a\x1cb \x85 c",)], "text string")
    rows = texts.select("text").unionByName(extra)
    found = quality_rules.measures(F.col("text"))
    for row in rows.select("text", *[v.alias(k) for k, v in found.items()]).collect():
        assert tuple(row)[1:] == measured(row.text), row.text


def test_order_does_not_change_what_is_kept(spark, odd_docs):
    found = quality_rules.measures(F.col("text"))
    names = list(quality_rules.RULES)
    kept = [odd_docs.where(quality_rules.first_rejection(found, order).isNull()).count()
            for order in (names, names[::-1])]
    assert kept[0] == kept[1] == quality_rules.keep_good(odd_docs).count() > 0


def test_costly_rules_that_reject_little_run_last(spark):
    docs = spark.createDataFrame([("x",)] * 50 + [("word " * 30,)] * 50, "text string")
    rules = {"slow": lambda m: m["n_repeat_words"] < 0, "short": lambda m: m["word_chars"] < 5}
    assert quality_rules.cascade_order(docs, rules=rules) == ["short", "slow"]


def test_keeps_prose_and_drops_junk(spark, odd_docs, no_docs):
    kept = quality_rules.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r.text for r in kept.collect()]
    assert not any(t is None or t.startswith(("tic", "#", "x")) for t in texts) and len(texts) >= 40
    assert quality_rules.keep_good(no_docs).count() == 0
