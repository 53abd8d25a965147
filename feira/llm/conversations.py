"""Repairs the structure of conversations by the cheapest edits.

A conversation should hold pairs of a user's and an assistant's message, after a system message at
most.  Every message is kept, given the other role, or deleted, and missing ones are inserted.

Messages are dealt out by conversation, sorted by turn and read as a stream.  For every state that
the repaired part may end in, the stream carries the cheapest edits from one Arrow batch to the next.
For each message it notes which edits continue which, in two bytes; the notes of giant conversations
spill to an unnamed file that ends with the task.  They are read backwards when the
conversation is over.  This stream has no texts: those follow the finished edits in a second one.
"""

from __future__ import annotations

import functools
import hashlib
import tempfile
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.common import WORD_BREAKS, saved, ship_package

DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
#: First letters of the roles that may follow the last one; the last of them can be inserted.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Last roles with which a conversation is complete.
COMPLETE = ("", "a")
COSTS = {KEEP: 0, REROLE: 2, INSERT: 2, DELETE: 3}
#: What it costs at most to continue from any state as from any other: two messages inserted or one
#: deleted, and one inserted.  Dearer edits can never become the cheapest.
CATCH_UP = 5
#: Bytes of notes that a task keeps in memory.
SPILL_BYTES = 64 << 20


class Path(NamedTuple):
    """The cheapest edits that end in a state; ``cost`` is what they cost above the best ones."""

    last: str
    cost: int


class Step(NamedTuple):
    """What one message does: the new paths, what all of them cost more, and how each came about."""

    paths: tuple[Path, ...]
    cost: int
    moves: tuple[tuple[int, str], ...]


def with_inserts(last: str) -> Iterator[tuple[str, str]]:
    """Up to two inserted messages, and the role they end with."""
    for count in range(3):
        yield INSERT * count, last
        last = NEXT[last][-1]


@functools.cache
def step(paths: tuple[Path, ...], role: str, fault: str | None) -> Step:
    """Continues all paths by a message.  Paths come in the ASCII order of their edits.

    Edits that lead to different states never begin with one another, since both end with the last
    message; so their order is decided before the next one.
    """
    options = []
    for number, (start, cost) in enumerate(paths):
        for inserts, last in with_inserts(start):
            paid = cost + len(inserts) * COSTS[INSERT]
            options.append((paid + COSTS[DELETE], number, inserts + DELETE, last))
            if fault in (BLANK, DUPLICATE):
                continue
            paid += fault == TRUNCATED
            if role in NEXT[last]:
                options.append((paid, number, inserts + KEEP, role))
            options.append((paid + COSTS[REROLE], number, inserts + REROLE, NEXT[last][-1]))
    best = {}
    for option in sorted(options):
        best.setdefault(option[3], option)
    least = min(cost for cost, *_ in best.values())
    ahead = sorted((o for o in best.values() if o[0] <= least + CATCH_UP), key=lambda o: o[1:3])
    return Step(tuple(Path(last, cost - least) for cost, _, _, last in ahead), least,
                tuple((number, edits) for _, number, edits, _ in ahead))


STEPS: dict[Step, int] = {}
STEP_LIST: list[Step] = []


@functools.cache
def numbered(paths: tuple[Path, ...], role: str, fault: str | None) -> int:
    """The number of a step in this process, to note it in two bytes."""
    found = step(paths, role, fault)
    if found not in STEPS:
        STEPS[found] = len(STEP_LIST)
        STEP_LIST.append(found)
    return STEPS[found]


class Conversation:
    """The edits and faults of a conversation whose messages arrive one by one."""

    def __init__(self, spill_bytes: int):
        self.paths, self.cost = (Path("", 0),), 0
        self.notes, self.waiting = tempfile.SpooledTemporaryFile(max_size=spill_bytes), []
        self.faults, self.turns, self.illegal = Counter(), 0, 0
        self.first = self.turn = self.message = None

    def add(self, turn: int | None, role: str, digest: bytes, fault: str | None) -> None:
        if fault != BLANK and self.message == (turn, role, digest):
            fault = DUPLICATE
        if self.message:
            self.illegal += self.message[1][:1] + role[:1] not in ("su", "ua", "au")
        self.message = turn, role, digest
        self.faults[fault] += 1
        if turn is not None and turn != self.turn:
            self.first, self.turn, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        number = numbered(self.paths, role[:1] or " ", fault)
        self.paths, self.cost = STEP_LIST[number].paths, self.cost + STEP_LIST[number].cost
        self.waiting.append(number)
        if len(self.waiting) == 1 << 16:
            self.write_notes()

    def write_notes(self) -> None:
        self.notes.write(np.array(self.waiting, np.uint16).tobytes())
        self.waiting = []

    def finish(self) -> dict:
        cost, number, edits = min((path.cost + len(inserts) * COSTS[INSERT], number, inserts)
                                  for number, path in enumerate(self.paths)
                                  for inserts, last in with_inserts(path.last) if last in COMPLETE)
        self.write_notes()
        parts, end = [edits], self.notes.tell()
        while end:
            start = max(0, end - (2 << 16))
            self.notes.seek(start)
            block = []
            for note in np.frombuffer(self.notes.read(end - start), np.uint16)[::-1].tolist():
                number, edits = STEP_LIST[note].moves[number]
                block.append(edits)
            parts.append("".join(reversed(block)))
            end = start
        self.notes.close()
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return {"gaps": min(gaps, 2 ** 63 - 1), BLANK: self.faults[BLANK], DUPLICATE: self.faults[DUPLICATE],
                TRUNCATED: self.faults[TRUNCATED], "illegal": self.illegal, "cost": self.cost + cost,
                "audit": "".join(reversed(parts))}


PLAN = "conversation string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _plan(spill_bytes: int):
    """One row of faults and edits for each conversation."""
    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, current = None, None
        for batch in batches:
            done = []
            for key, turn, role, digest, fault in zip(*(batch[c] for c in ("conversation", "turn", "role", "digest", "fault"))):
                if current is None or key != name:
                    if current:
                        done.append({"conversation": name} | current.finish())
                    name, current = key, Conversation(spill_bytes)
                current.add(None if turn is None else int(turn), role, digest, fault)
            yield pd.DataFrame(done, columns=[c.split()[0] for c in PLAN.split(", ")])
        if current:
            yield pd.DataFrame([{"conversation": name} | current.finish()])
    return plan


MESSAGES = "conversation string, place long, edit string, role string, text string"


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repaired messages; the edits of a conversation come before its messages."""
    name, edits, at, place, last = None, "", 0, 0, ""
    for batch in batches:
        done = []

        def put(edit: str, role: str, text: str) -> None:
            nonlocal place, last
            done.append((name, place, edit, role, text))
            place, last = place + 1, role[:1]

        for key, audit, role, text in zip(*(batch[c] for c in ("conversation", "audit", "role", "text"))):
            if audit is not None:
                name, edits, at, place, last = key, audit, 0, 0, ""
            else:
                edit, at = edits[at], at + 1
                if edit == KEEP:
                    put(edit, role, text)
                elif edit == REROLE:
                    put(edit, ROLES[NEXT[last][-1]], text)
            while at < len(edits) and edits[at] == INSERT:
                put(INSERT, ROLES[NEXT[last][-1]], "")
                at += 1
        yield pd.DataFrame(done, columns=[c.split()[0] for c in MESSAGES.split(", ")])


def fault(text: Column) -> Column:
    """What is wrong with a text by itself: it is blank, or does not end like a sentence."""
    content = F.rtrim(text, F.lit(WORD_BREAKS))
    return F.when(content == "", BLANK).when(~F.substring(content, -1, 1).isin(".", "!", "?"), TRUNCATED)


def repair(rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
           text_column: str = "text", spill_bytes: int = SPILL_BYTES) -> tuple[DataFrame, DataFrame]:
    """Finds the cheapest edits of every conversation; returns (conversations, messages).

    Conversations have the id, the number of turns missing between the first and the last (``gaps``),
    of ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` messages and of
    ``illegal`` neighbours, and the ``cost`` and letters (``audit``) of the edits: Keep, Rerole,
    Delete, Insert.  Each message counts for its first fault.  Blank and duplicate messages are
    deleted; truncated ones cost 1 more where they stay.  Of equally cheap edits, the first in
    ASCII order are made.

    Messages are the repaired ones: the id, ``place`` (from 0), ``edit``, ``role`` and ``text``.  A
    conversation lies in one partition, in order.

    Rows without a turn come first; rows of one turn are ordered by role and text.  A NULL role or
    text counts as one space, so the text is blank.  Roles are told by their first letter.  Rows
    without an id form one conversation.  Repeated rows are duplicates.  No rows, no conversations.
    """
    ship_package(rows.sparkSession)
    ids = rows.schema[id_column].dataType
    messages = rows.select(
        F.col(id_column).cast("string").alias("conversation"), F.col(turn_column).cast("string").alias("turn"),
        F.coalesce(role_column, F.lit(" ")).alias("role"), F.coalesce(text_column, F.lit(" ")).alias("text")) \
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    order = [F.col("turn").cast("long"), "role", "digest"]

    slim = messages.select("conversation", "turn", "role", "digest", fault(F.col("text")).alias("fault"))
    again = slim.groupBy("conversation", "role", "digest").agg(
        F.min(F.struct(F.col("turn").cast("long"))).alias("first"), F.count("*").alias("copies")).where("copies > 1") \
        .select(F.col("conversation").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"), "first")
    later = F.struct(F.col("turn").cast("long")) > F.col("first")
    marked = slim.join(again, F.col("conversation").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r"))
                       & (F.col("digest") == F.col("d")), "left") \
        .withColumn("fault", F.when((F.col("fault") == BLANK) | ~F.coalesce(later, F.lit(False)), F.col("fault"))
                    .otherwise(DUPLICATE))
    edits = saved(marked.select("conversation", "turn", "role", "digest", "fault").repartition("conversation")
                  .sortWithinPartitions("conversation", *order).mapInPandas(_plan(spill_bytes), PLAN), "edits")

    nothing = F.lit(None).cast("string")
    heads = edits.select("conversation", "audit", nothing.alias("turn"), nothing.alias("role"),
                         F.lit(None).cast("binary").alias("digest"), nothing.alias("text"))
    repaired = heads.unionByName(messages.withColumn("audit", nothing)).repartition("conversation") \
        .sortWithinPartitions("conversation", F.col("audit").isNull(), *order) \
        .select("conversation", "audit", "role", "text").mapInPandas(_apply, MESSAGES)
    return tuple(table.select(F.col("conversation").cast(ids).alias(id_column), *table.columns[1:])
                 for table in (edits, repaired))


def digests(messages: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation as ``role:text`` lines, from the messages that ``repair`` returns."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, running = None, None
        for batch in batches:
            done = []
            for key, place, role, text in zip(*(batch[c] for c in ("key", "place", "role", "text"))):
                if place == 0:
                    if running:
                        done.append((name, running.hexdigest()))
                    name, running = key, hashlib.sha256()
                running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["key", "sha256"])
        if running:
            yield pd.DataFrame([(name, running.hexdigest())], columns=["key", "sha256"])

    found = messages.select(F.col(id_column).cast("string").alias("key"), "place", "role", "text") \
        .mapInPandas(digest, "key string, sha256 string")
    return found.select(F.col("key").cast(messages.schema[id_column].dataType).alias(id_column), "sha256")
