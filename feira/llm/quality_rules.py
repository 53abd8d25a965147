"""Quality rules as a short-circuit cascade.

Every rule is a condition under which a document is rejected.  On a bounded sample, each rule's
cost and the share of documents it rejects are measured; rules then run in the order of
rejections per cost, and a document meets no further rule once one has rejected it.  All rules share
the words of a text, which are split once.  The order changes the running time only: a document is
kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.common import WORD_BREAKS, let, saved, words

SYMBOLS = "#*$%&|<>"
#: Words in the windows that are compared within a text.
WINDOW = 5
#: About how many documents costs and rejections are estimated on.
SAMPLE_ROWS = 2000

Rule = Callable[[Mapping[str, Column]], Column]

#: Each rule takes the measures of a text by name and is true for a text to reject.
RULES: dict[str, Rule] = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 20 * m["n_words"],
    "repeated_lines": lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"],
}


def repeated_words(of: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that the text holds more than once."""
    def within(tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(tokens) - WINDOW)
        return let(F.transform(starts, lambda i: F.xxhash64(
            *[F.get(tokens, i + k) for k in range(WINDOW)])), covered)

    def covered(windows: Column) -> Column:
        marked = let(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
                     lambda s: F.filter(s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"])
                                        | (x["h"] == F.get(s, j + 1)["h"])))
        steps = let(F.sort_array(F.transform(marked, lambda x: x["i"])),
                    lambda p: F.transform(p, lambda x, j: F.least(
                        F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW)))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)) \
            .otherwise(F.aggregate(steps, F.lit(0), lambda total, step: total + step))

    return let(of, lambda tokens: F.when(F.size(tokens) <= WINDOW, F.lit(0))
               .otherwise(within(tokens)))


def measures(text: Column, tokens: Column | None = None) -> dict[str, Column]:
    """What the rules look at, by name; NULL counts as a text without words.

    ``tokens`` are the text's words, if they are at hand.
    """
    tokens = words(text) if tokens is None else tokens
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WORD_BREAKS)) != "")

    def without(characters: str) -> Column:
        return F.length(F.translate(text, characters, ""))

    return {
        "n_words": F.size(tokens).cast("long"),
        "word_chars": without(WORD_BREAKS).cast("long"),
        "n_symbols": (F.length(text) - without(SYMBOLS)).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(tokens).cast("long"),
    }


def cascade_order(docs: DataFrame, text_column: str = "text", rules: Mapping[str, Rule] = RULES,
                  sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names, the one with the most rejections per second on the sample first."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = saved(docs.select(F.col(text_column).alias("text")).sample(share, seed=1)
                   .withColumn("tokens", words(F.col("text"))), "rule_sample")
    found = measures(F.col("text"), F.col("tokens"))

    def timed(rejects: Column) -> tuple[int, float]:
        began = time.perf_counter()
        count = sample.agg(F.count_if(rejects)).first()[0]
        return count, time.perf_counter() - began

    timed(F.col("text") == "")
    _, idle = timed(F.col("text") == "")
    gain = {}
    for name, rule in rules.items():
        rejected, seconds = timed(rule(found))
        gain[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def first_rejection(found: Mapping[str, Column], order: list[str],
                    rules: Mapping[str, Rule] = RULES) -> Column:
    """Name of the first rule that rejects a text with these measures; NULL if none does."""
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(rules[name](found), F.lit(name)).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, text_column: str = "text", rules: Mapping[str, Rule] = RULES,
              sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    NULL, empty and blank texts have no words and go.  Equal rows are judged alike.
    """
    order = cascade_order(docs, text_column, rules, sample_rows)
    text = F.col(text_column)
    return docs.where(let(words(text), lambda tokens: first_rejection(measures(text, tokens), order, rules).isNull()))
