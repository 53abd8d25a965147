"""Byte-pair encoding and decoding with forced boundaries.

A merge only ever joins two bytes that stand side by side inside some token of the vocabulary.
Wherever a word holds a pair that no token contains, a cut is certain.  The fragments between
such cuts are encoded independently and concatenated, which gives the ids of the whole word; as
fragments are short and recur, most are encoded once per worker and then looked up.

Reads tokenizer definitions (JSON) of the kind "BPE over bytes with a word-end suffix": text is
brought to NFC and lower case, white space is dropped, and the definition's pattern splits words.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.models import BPE

from feira.llm.common import ship_package

#: Words, fragments and stretches between white space that a worker remembers; beyond it starts anew.
REMEMBERED = 400_000
#: What separates words: characters with the Unicode property White_Space.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0  -     　]+")
#: Characters at which Python's split() also breaks, though they are no white space.
SEPARATORS = re.compile(r"[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Remembered(dict):
    """A dictionary that computes missing values and forgets everything when it is full."""

    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class Tokenizer:
    """Encodes texts to packed little-endian 32-bit ids, and decodes them."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        self.vocabulary, self.suffix = model["vocab"], suffix
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = dict((i, t) for t, i in [*self.vocabulary.items(), *self.special.items()])
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        inner = BPE(self.vocabulary, merges)
        self.last = BPE(self.vocabulary, merges, end_of_word_suffix=suffix)
        self.joinable = {token[i:i + 2] for word in self.vocabulary
                         for token in [word.removesuffix(suffix)] for i in range(len(token) - 1)}
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        self.symbols = byte_symbols()
        self.inner = Remembered(lambda fragment: self.merge(inner, fragment))
        self.words = Remembered(self.encode_word)
        self.chunks = Remembered(self.encode_chunk)

    @staticmethod
    def merge(model: BPE, fragment: str) -> bytes:
        """Packed ids of a fragment, by the merges of the vocabulary."""
        return b"".join([token.id.to_bytes(4, "little") for token in model.tokenize(fragment)])

    def encode_word(self, word: str) -> bytes:
        """Ids of a word, fragment by fragment."""
        if not (word.isascii() and word.isprintable()):  # printable bytes stand for themselves
            word = "".join([self.symbols[b] for b in word.encode()])
        ids, start = [], 0
        for i, pair in enumerate(map(add, word, word[1:]), 1):
            if pair not in self.joinable:
                ids.append(self.inner[word[start:i]])
                start = i
        return b"".join([*ids, self.merge(self.last, word[start:])])

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of text without white space."""
        if chunk.isascii() and chunk.isalpha():
            return self.words[chunk]
        return b"".join(map(self.words.__getitem__, self.pattern.findall(chunk)))

    def encode_plain(self, text: str) -> bytes:
        if not text.isascii():  # capital sigma is lowered without regard to its place in a word
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        chunks = filter(None, WHITE_SPACE.split(text)) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.chunks.__getitem__, chunks))

    def encode(self, text: str) -> bytes:
        ids, start = [], 0
        for found in self.specials.finditer(text):
            ids += [self.encode_plain(text[start:found.start()]),
                    self.special[found[0]].to_bytes(4, "little")]
            start = found.end()
        return b"".join([*ids, self.encode_plain(text[start:] if start else text)])

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, special ones too, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def codec(spark: SparkSession, path: str):
    """``(encode, decode)`` for the tokenizer definition in the file ``path``.

    ``encode(text)`` gives the ids as packed little-endian unsigned 32-bit integers (binary),
    ``decode(ids)`` the text of such ids.  NULL and empty texts have no ids, and no ids give the
    empty text.  Texts are encoded whole, at any length.  The definition, a few megabytes, is
    read once and sent to the workers.
    """
    ship_package(spark)
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        run = _tokenizer(definition.value).encode
        return pa.array([run(t.as_py() or "") for t in texts], pa.binary())

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        run = _tokenizer(definition.value).decode
        return pa.array([run(ids.as_py() or b"") for ids in packed], pa.string())

    return encode, decode


def token_count(ids: Column) -> Column:
    """Number of packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
