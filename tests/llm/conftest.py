"""Made-up documents that hold the odd cases every corpus operator must handle."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, " \
         "digest string, shard string, slot string, size string, cell string"


def prose(seed: int, n_words: int) -> str:
    """Words made up from a small set of syllables."""
    rng = random.Random(seed)
    syllables = ["ba", "ko", "ri", "tu", "ne", "sha", "lo", "mi", "ve", "zu"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words))


def odd_texts() -> list[str | None]:
    return [None, "", " \t\n", "a", "one two three four", "\x00\x1c", "ÀÉ ñandú ΑΣ İstanbul 東京 🙂",
            "x" * 70_000, prose(1, 6000), "tic tac " * 400, "line one\nline one\n\nline one",
            "# * $ % & | < > a b c d"]


@pytest.fixture(scope="session")
def odd_rows():
    """(doc_id, text, source): odd texts, equal texts, repeated rows, and missing ids and sources."""
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}") for i, text in enumerate(odd_texts())]
    rows += [(100 + i, prose(i % 7, 40 + i % 7), "s1") for i in range(40)]
    return rows + [rows[8], rows[8], (None, "no id", "s0"), (None, prose(3, 43), "é")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows as a table with extra columns whose names operators may use themselves."""
    return spark.createDataFrame([(i, t, "en", s, None, "r", "d", "s", "l", "z", "c")
                                  for i, t, s in odd_rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
