"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text per language knows every string that the text contains.  A
new text is parsed against each automaton into phrases, each the longest match from where the
last one ended.  Few phrases mean that the text repeats what the language's sample holds:
``phrases * log2(sample length) / text length`` estimates the cross-entropy in bits per symbol,
and the language with the lowest estimate wins.

Texts are parsed whole, in segments of a fixed length that run side by side in numpy.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.llm.common import ship_package

#: Labelled documents and symbols of their text per language from which automata are built.
SAMPLE_DOCS, SAMPLE_SYMBOLS = 400, 40_000
#: Letters told apart; rarer ones share one symbol.
LETTERS = 60
GAP, RARE, FIRST = 0, 1, 2
SEGMENT = 256
#: Symbols parsed at once by a worker.
AT_ONCE = 2_000_000
UNKNOWN = "und"


def symbols(text: str, table: np.ndarray) -> np.ndarray:
    """A text in lower case as symbols; runs of anything but letters are one gap."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    found = table[points]
    return found[(found != GAP) | (np.roll(found, 1) != GAP)]


def letter_table(sample: str) -> np.ndarray:
    """The symbol of every code point: own ones for the sample's most frequent letters."""
    points, counts = np.unique(np.frombuffer(sample.lower().encode("utf-32-le", "replace"), "<u4"),
                               return_counts=True)
    table = np.full(0x110000, GAP, np.uint8)
    for point in range(0x110000):
        if chr(point).isalpha():
            table[point] = RARE
    letters = [p for _, p in sorted(zip(-counts, points)) if table[p] == RARE][:LETTERS]
    table[letters] = np.arange(FIRST, FIRST + len(letters))
    return table


def suffix_automaton(text: np.ndarray, width: int) -> np.ndarray:
    """Transitions of the automaton of all substrings: ``[state * width + symbol]``, 0 for none."""
    follow, link, length, last = [{}], [-1], [0], 0
    for symbol in text.tolist():
        state, new = last, len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and symbol not in follow[state]:
            follow[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = follow[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(follow)
                follow.append(dict(follow[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and follow[state].get(symbol) == target:
                    follow[state][symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    table = np.zeros((len(follow), width), np.int32)
    for state, targets in enumerate(follow):
        table[state, [*targets]] = [*targets.values()]
    return table.ravel()


class CrossParser:
    """Counts the phrases of texts against the sample of each language."""

    def __init__(self, samples: dict[str, str]):
        self.table = letter_table("".join(samples.values()))
        self.width = int(self.table.max()) + 2  # the last symbol fills up segments
        self.languages = [*samples]
        found = [symbols(text, self.table)[:SAMPLE_SYMBOLS] for text in samples.values()]
        self.bits = np.log2([max(2, len(x)) for x in found])
        self.automata = [suffix_automaton(x, self.width) for x in found]

    def phrases(self, segments: np.ndarray, automaton: np.ndarray) -> np.ndarray:
        """Phrases that end within each column of ``segments``."""
        state = np.zeros(segments.shape[1], np.int32)
        ended = np.zeros(segments.shape[1], np.int32)
        for symbol in segments:
            state = automaton[state * self.width + symbol]
            stuck = np.flatnonzero(state == 0)
            ended[stuck] += 1
            state[stuck] = automaton[symbol[stuck]]
        return ended

    def entropies(self, texts: list[np.ndarray]) -> np.ndarray:
        """Bits per symbol of each text under each language."""
        sizes = np.array([len(t) for t in texts])
        pieces = -(-sizes // SEGMENT)
        of = np.repeat(np.arange(len(texts)), pieces)
        flat = np.full(pieces.sum() * SEGMENT, self.width - 1, np.uint8)
        for start, text in zip((np.cumsum(pieces) - pieces) * SEGMENT, texts):
            flat[start:start + len(text)] = text
        segments = np.ascontiguousarray(flat.reshape(-1, SEGMENT).T)
        filled = np.bincount(of, (segments == self.width - 1).sum(0), len(texts))
        counts = [np.bincount(of, self.phrases(segments, a), len(texts)) - filled + 1
                  for a in self.automata]
        return np.array(counts).T * self.bits / np.maximum(sizes, 1)[:, None]

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """The language and a score for each text."""
        waiting: list[np.ndarray] = []
        total = 0
        for i, text in enumerate(texts):
            waiting.append(symbols(text or "", self.table))
            total += len(waiting[-1])
            if total > AT_ONCE or i == len(texts) - 1:
                bits = self.entropies(waiting)
                order = np.argsort(bits, axis=1, kind="stable")
                for found, row, by in zip(waiting, bits, order):
                    if not len(self.languages) or not (found != GAP).any():
                        yield UNKNOWN, 0.0
                    else:
                        yield self.languages[by[0]], \
                            1.0 if len(by) == 1 else float(1 - row[by[0]] / row[by[1]])
                waiting, total = [], 0


@functools.lru_cache(maxsize=2)
def _parser(samples: bytes) -> CrossParser:
    return CrossParser(pickle.loads(samples))


def sample_by_language(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       language_column: str = "lang") -> dict[str, str]:
    """Text of each language, most frequent language first, to learn from.

    At most ``SAMPLE_DOCS`` documents per language, picked by hash, give equal shares of
    ``SAMPLE_SYMBOLS`` characters, each from a place in its text that is picked by hash too.  Rows
    without text or language are left out.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                           F.col(language_column).alias("lang")).where("text <> '' and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    first = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    picked = rows.select("id", "lang").withColumn("n", F.row_number().over(first)).where(F.col("n") <= SAMPLE_DOCS) \
        .groupBy(F.col("id").alias("of"), F.col("lang").alias("in_lang")).agg(F.count("*").alias("n")) \
        .withColumn("share", F.ceil(SAMPLE_SYMBOLS / F.sum("n").over(Window.partitionBy("in_lang"))).cast("int"))
    places = F.greatest(F.length("text") - F.col("share") + 1, F.lit(1))
    share = F.substring("text", (F.pmod(F.xxhash64("id", F.lit("place")), places) + 1).cast("int"), F.col("share"))
    texts: dict[str, list[str]] = {lang: [] for lang in sorted(sizes, key=lambda x: (-sizes[x], x))}
    # The picked ids are few, so they go to the texts.
    for row in rows.join(F.broadcast(picked), F.col("id").eqNullSafe(F.col("of")) & (F.col("lang") == F.col("in_lang"))) \
            .select("id", "lang", share.alias("text")).orderBy(F.xxhash64("id"), "text").collect():
        texts[row["lang"]].append(row["text"])
    return {lang: " ".join(found)[:2 * SAMPLE_SYMBOLS] for lang, found in texts.items()}


def identifier(spark: SparkSession, samples: dict[str, str]):
    """A function from a text column to ``struct<lang, score>``.

    ``score`` is 0 if another language fits as well and nears 1 the better the first fits.
    NULL and texts without a letter are ``und`` with score 0, as is every text if nothing was
    learned; with one language, every other text has it, with score 1.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(pickle.dumps(samples))
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = _parser(shared.value).predict(texts.to_pylist())
        return pa.array([{"lang": lang, "score": score} for lang, score in found], kind)

    return identify


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == fold
