"""Finds licence notices in texts through a positional index of their rarest words.

A notice is a short template of words.  How rare each of its words is (its inverse document
frequency) is counted over all texts.  Only a notice's rarest words are looked up in a text: enough
of them that no text can match without one.  Each place where such a word stands, less its
position in the template, is where the notice would have to begin.  There the mandatory key phrases
must stand in full, and the words that agree must make up the required share of the notice's weight.

Texts never leave their partition; only the counts of the templates' words pass through the driver.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of digits, letters and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Share of a notice's weight that must agree.
SHARE = 0.8


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its words, and the phrases that must not differ."""

    label: str
    text: str
    keys: tuple[str, ...]

    @property
    def words(self) -> list[str]:
        return re.findall(WORD, self.text.lower())

    @property
    def mandatory(self) -> set[int]:
        """Positions of the key phrases' words."""
        found = set()
        for key in (re.findall(WORD, k.lower()) for k in self.keys):
            starts = [i for i in range(len(self.words)) if self.words[i:i + len(key)] == key]
            if not starts:
                raise ValueError(f"'{' '.join(key)}' is not part of the notice {self.label}")
            found |= {starts[0] + i for i in range(len(key))}
        return found


def phrase(label: str, text: str) -> Notice:
    """A notice of which every word is mandatory."""
    return Notice(label, text, (text,))


#: Phrases that mark a text as licensed or reserved.
PHRASES = (
    phrase("cc-by", "cc by"),
    phrase("gpl", "general public license"),
    phrase("reserved", "all rights reserved"),
)

#: Usual wording of the notices that name a licence.
NOTICES = (
    Notice("apache-2.0", "licensed under the Apache License, Version 2.0", ("apache license", "2 0")),
    Notice("mit", "released under the MIT License", ("mit license",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
           "and associated documentation files", ("hereby granted free of charge", "this software")),
    Notice("gpl-3.0", "licensed under the GNU General Public License, version 3", ("general public license", "3")),
    Notice("gpl-2.0", "licensed under the GNU General Public License, version 2", ("general public license", "2")),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted",
           ("redistribution and use", "source and binary forms")),
    Notice("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license", "2 0")),
    Notice("cc-by-4.0", "licensed under CC BY 4.0", ("cc by 4 0",)),
    Notice("cc-by-sa-4.0", "licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    Notice("cc-by-nc-4.0", "licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
)


def words(text: Column) -> Column:
    """The words of a text in lower case; none for NULL."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def rarity(docs: DataFrame, notices: tuple[Notice, ...], text_column: str = "text") -> dict[str, float]:
    """Inverse document frequency, over all of ``docs``, of every word of the notices."""
    vocabulary = sorted({w for n in notices for w in n.words})
    counts = docs.select(F.explode(F.array_append(F.array_intersect(
        words(F.col(text_column)), F.array(*map(F.lit, vocabulary))), F.lit(""))).alias("word")) \
        .groupBy("word").count()
    found = {r["word"]: r["count"] for r in counts.collect()}  # at most one row for each word of a notice
    return {w: math.log((found.get("", 0) + 1) / (found.get(w, 0) + 1)) + 1 for w in vocabulary}


def rarest(notice: Notice, weights: dict[str, float], share: float) -> list[int]:
    """The fewest positions of which every match must hold one, rarest words first.

    Mandatory words stand in every match, so the rarest of them is enough by itself.  Without
    any, words are taken until the rest weigh less than the required share.
    """
    order = sorted(range(len(notice.words)), key=lambda i: (-weights[notice.words[i]], i))
    if notice.mandatory:
        return [next(i for i in order if i in notice.mandatory)]
    total, taken = sum(weights[w] for w in notice.words), 0
    while sum(weights[notice.words[i]] for i in order[taken:]) >= share * total - 1e-9:
        taken += 1
    return order[:taken]


def matches(tokens: Column, hits: Column, notice: Notice, weights: dict[str, float], share: float) -> Column:
    """Where a notice stands in a text: its first word's position and the share that agrees.

    ``hits`` are the positions in ``tokens`` of words looked up in the index.
    """
    total = sum(weights[w] for w in notice.words)
    template = F.array(*[F.struct(F.lit(i).alias("at"), F.lit(w).alias("word"), F.lit(weights[w] / total).alias("weight"))
                         for i, w in enumerate(notice.words)])
    keys = F.array(*[F.struct(F.lit(i).alias("at"), F.lit(notice.words[i]).alias("word"))
                     for i in sorted(notice.mandatory)])
    starts = F.array_distinct(F.concat(*[
        F.transform(F.filter(hits, lambda p: F.get(tokens, p) == notice.words[i]), lambda p: p - i)
        for i in rarest(notice, weights, share)]))
    if notice.mandatory:
        starts = F.filter(starts, lambda s: F.forall(
            keys, lambda k: F.coalesce(F.get(tokens, s + k["at"]) == k["word"], F.lit(False))))
    if len(notice.mandatory) == len(notice.words):
        return F.transform(starts, lambda s: F.struct(s.alias("start"), F.lit(1.0).alias("share")))
    agreeing = F.transform(starts, lambda s: F.struct(s.alias("start"), F.aggregate(
        template, F.lit(0.0), lambda sum_, t: sum_ + F.when(F.get(tokens, s + t["at"]) == t["word"], t["weight"])
        .otherwise(0.0)).alias("share")))
    return F.filter(agreeing, lambda m: m["share"] >= share - 1e-9)


def _labelled(places: Column, label: str) -> Column:
    return F.transform(F.array_sort(places), lambda m: F.struct(
        F.lit(label).alias("label"), m["start"].alias("start"), m["share"].alias("share")))


def scan(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES, share: float = SHARE,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's id, ``n_words`` and ``found``: its notices as (label, start, share).

    ``start`` counts words from 0; it is negative where a text begins within a notice.  Notices are
    listed in the order given, their places in the order of the text.  NULL and empty texts have no
    words and no notices.  Repeated rows are scanned each time; no documents give no rows.
    """
    weights = rarity(docs, notices, text_column)
    looked_up = sorted({n.words[i] for n in notices for i in rarest(n, weights, share)})
    tokens = docs.select(F.col(id_column), words(F.col(text_column)).alias("_words"))
    places = tokens.withColumn("_hits", F.when(
        F.arrays_overlap("_words", F.array(*map(F.lit, looked_up))),
        F.filter(F.sequence(F.lit(0), F.size("_words") - 1), lambda i: F.get("_words", i).isin(looked_up))))
    found = F.flatten(F.array(*[_labelled(matches(F.col("_words"), F.col("_hits"), n, weights, share), n.label)
                                for n in notices]))
    none = F.array().cast("array<struct<label:string,start:int,share:double>>")
    return places.select(id_column, F.size("_words").cast("long").alias("n_words"),
                         F.when(F.col("_hits").isNull(), none).otherwise(found).alias("found"))
