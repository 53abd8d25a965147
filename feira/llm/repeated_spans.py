"""Removal of long byte strings that occur more than once in a corpus.

Sorting every suffix of the corpus would carry one tuple per byte of text.  This operator orders
only sample suffixes and induces the rest from them.  The suffix starting at ``p`` is assigned to
the sample suffix at the smallest 8-byte hash among the next ``WINDOW`` positions, which depends
on the text alone: equal strings have equal samples at equal distances.  Neighbouring positions
with the same sample form a block.

1. Blocks are compared by the bytes that all their strings share.  Most are unique, and none of
   their strings can occur twice.
2. Blocks that are equal from the first byte to the last repeat as a whole.
3. Only in the others, which lie at the edges of repeated passages, is every position compared.

Comparisons go through disk-backed shuffles as packed arrays of fingerprints (128 bits for blocks,
64 and more for positions).  Each task first settles what repeats within what it has gathered and
sends one of each equal string, so a passage that stands in most documents costs little more than a
rare one, and no task gathers all its places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.common import saved, ship_package
from feira.llm.fingerprints import PIECE, changes, fingerprints

LENGTH = 200
#: Positions among which a sample is chosen; strings of a block share LENGTH + 1 - WINDOW bytes.
WINDOW = 128
#: Blocks with equal shared bytes that are sent from a batch; of more, positions are compared.
SENT = 16
#: A block's state: all its strings repeat; its positions take part in comparisons; others that
#: share its bytes were not sent.
WHOLE, COMPARE, MORE = 1, 2, 4
#: Positions that a task gathers before it settles and sends them, which bounds its memory.
GATHERED = 3_000_000
#: Parts sent in one go.
PARTS_AT_ONCE = 8
INDEX_BITS = np.uint64(24)
PACKED = "part int, settled boolean, data binary"
BLOCK = np.dtype([("shared", "<u8"), ("full", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("size", "u1"),
                  ("state", "u1")])
STATES = "doc bigint, start bigint, size int, state int"
POSITION = np.dtype([("key", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("state", "u1")])
RUNS = "doc bigint, start bigint, size int"


def sample_positions(text: np.ndarray) -> np.ndarray:
    """For each position, that of the smallest hash among the next WINDOW ones, the first if equal."""
    grams = text.astype(np.uint64)
    for step in (1, 2, 4):
        grams[:-step] |= grams[step:] << np.uint64(8 * step)
    for _ in range(2):
        grams *= np.uint64(0xD6E8FEB86659FD93)
        grams ^= grams >> np.uint64(32)
    ranked = np.full(-(-len(text) // WINDOW) * WINDOW + WINDOW, ~np.uint64(0))
    ranked[:len(text)] = (grams >> INDEX_BITS << INDEX_BITS) | np.arange(len(text), dtype=np.uint64)
    rows = ranked.reshape(-1, WINDOW)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()[WINDOW - 1:][:len(text)]
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()[:len(text)]
    return (np.minimum(ahead, behind) & ((np.uint64(1) << INDEX_BITS) - np.uint64(1))).astype(np.int64)


def pieces(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of a batch laid end to end: bytes, end of each text, its document, and its offset in it."""
    parts, total = [], 0
    for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
        raw = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else []
        for start in range(0, max(0, len(raw) - LENGTH + 1), PIECE):
            part = raw[start:start + PIECE + LENGTH - 1]
            if total + len(part) > PIECE + LENGTH and parts:
                yield _joined(parts)
                parts, total = [], 0
            parts.append((part, doc, start))
            total += len(part)
    if parts:
        yield _joined(parts)


def _joined(parts):
    texts, docs, starts = zip(*parts)
    ends = np.cumsum([len(t) for t in texts])
    return np.concatenate(texts), ends, np.array(docs, np.int64), np.array(starts, np.int64)


def blocks(text: np.ndarray, ends: np.ndarray, docs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The blocks of all positions at which a string of LENGTH bytes starts."""
    sizes = np.diff(ends, prepend=0)
    of = np.repeat(np.arange(len(ends)), sizes)
    starts = np.flatnonzero(np.arange(len(text)) + LENGTH <= ends[of])
    sample, of = sample_positions(text)[starts], of[starts]
    first = np.flatnonzero(np.r_[True, (np.diff(sample) != 0) | (np.diff(of) != 0)])
    start, last = starts[first], starts[np.r_[first[1:] - 1, len(starts) - 1]]
    sample, of = sample[first], of[first]
    one, two = fingerprints()
    found = np.zeros(len(first), BLOCK)
    found["shared"] = one.of(one.sums(text), sample, sample + LENGTH + 1 - WINDOW)
    reach = (sample - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    found["full"] = two.of(two.sums(text), start, last + LENGTH) + reach
    found["doc"], found["start"] = docs[of], start - (ends - sizes)[of] + offsets[of]
    found["size"] = last - start + 1
    return found


def _distinct(found: np.ndarray, *keys: str) -> np.ndarray:
    """Sorted by keys and place, each place once (copies of a text are one place)."""
    found = found[np.lexsort((~found["state"], found["start"], found["doc"], *(found[k] for k in keys[::-1])))]
    return found[changes(found, *keys, "doc", "start")]


def _packed(found: np.ndarray, part: np.ndarray, settled: bool) -> Iterator[pa.RecordBatch]:
    """One row per part; values stand column by column, which compresses better."""
    order = np.lexsort((found["start"], found["doc"], part))
    at, first = np.unique(part[order], return_index=True)
    groups = np.split(order, first[1:])
    for i in range(0, len(at), PARTS_AT_ONCE):
        here = at[i:i + PARTS_AT_ONCE]
        data = [b"".join(found[name][rows].tobytes() for name in found.dtype.names)
                for rows in groups[i:i + PARTS_AT_ONCE]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(here, pa.int32()), pa.array([settled] * len(here), pa.bool_()), pa.array(data, pa.binary())],
            ["part", "settled", "data"])


def _unpacked(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """What a partition is to compare, and what was settled before."""
    found: dict[bool, list] = {False: [np.zeros(0, kind)], True: [np.zeros(0, kind)]}
    for batch in batches:
        for settled, data in zip(batch.column("settled").to_pylist(), batch.column("data").to_pylist()):
            rows, offset = np.zeros(len(data) // kind.itemsize, kind), 0
            for name in kind.names:
                rows[name] = np.frombuffer(data, kind[name], len(rows), offset)
                offset += len(rows) * kind[name].itemsize
            found[settled].append(rows)
    return np.concatenate(found[False]), np.concatenate(found[True])


def _group_sums(new: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """For every row, the number of rows (or the sum of values) in its group."""
    group = np.cumsum(new) - 1
    return np.bincount(group, values)[group] if len(new) else np.zeros(0)


def _send_blocks(parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(*piece) for piece in pieces(batch)]
            if not found:
                continue
            found = _distinct(np.concatenate(found), "shared", "full")
            first = changes(found, "shared", "full")
            found["state"] = np.where(_group_sums(first) > 1, WHOLE, 0)
            again, found = found[~first], found[first]
            new = np.flatnonzero(changes(found, "shared"))
            rank = np.arange(len(found)) - np.repeat(new, np.diff(np.r_[new, len(found)]))
            found["state"] |= np.where(_group_sums(changes(found, "shared")) > SENT, MORE, 0).astype("u1")
            rest, found = found[rank >= SENT], found[rank < SENT]
            rest["state"] |= COMPARE
            yield from _packed(found, (found["shared"] % np.uint64(parts)).astype(int), False)
            settled = np.concatenate([again, rest])
            yield from _packed(settled, settled["doc"] % parts, True)
    return send


def _judge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, settled = _unpacked(batches, BLOCK)
    found = _distinct(found, "shared", "full")
    new, first = changes(found, "shared"), changes(found, "shared", "full")
    whole = (_group_sums(first) > 1) | (_group_sums(first, found["state"] & WHOLE) > 0)
    repeated = (_group_sums(new) > 1) | (_group_sums(new, found["state"]) > 0)
    # One of each equal block stands for it where blocks that differ further out are compared.
    differ = _group_sums(new, ~whole | (found["state"] & MORE > 0)) > 0
    found["state"] = np.where(whole, WHOLE, 0) | np.where(~whole | (first & differ), COMPARE, 0)
    found = np.concatenate([found[repeated], settled])
    yield pa.RecordBatch.from_arrays(
        [pa.array(found["doc"]), pa.array(found["start"].astype(np.int64)),
         pa.array(found["size"].astype(np.int32)), pa.array(found["state"].astype(np.int32))],
        ["doc", "start", "size", "state"])


def _positions(doc: int, text: np.ndarray, start: np.ndarray, size: np.ndarray,
               parts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All positions of some blocks with their fingerprints, and the part that compares each."""
    one, two = fingerprints()
    for low in range(0, len(text), PIECE):
        here = (start >= low) & (start < low + PIECE)
        if here.any():
            piece, n = text[low:low + PIECE + 2 * LENGTH - 1], size[here]
            at = np.repeat(start[here] - low - np.cumsum(n) + n, n) + np.arange(n.sum())
            rows = np.zeros(len(at), POSITION)
            rows["key"] = one.of(one.sums(piece), at, at + LENGTH)
            rows["doc"], rows["start"] = doc, at + low
            yield rows, (two.of(two.sums(piece), at, at + LENGTH) % np.uint64(parts)).astype(np.int32)


def _squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed before they are moved."""
    pack = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        texts = pa.array([pack(t.as_buffer()) for t in batch.column("text")], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("doc"), texts],
                                         ["doc_id", "doc", "text"])


def _bytes(text: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(text.as_buffer()), np.uint8)


def _settle_positions(sent: list[tuple[np.ndarray, np.ndarray]], parts: int) -> Iterator[pa.RecordBatch]:
    """Sends one of each equal string to be compared and the others as settled; empties ``sent``."""
    if not sent:
        return
    found, part = (np.concatenate(x) for x in zip(*sent))
    sent.clear()
    order = np.lexsort((found["start"], found["doc"], found["key"], part))
    found, part = found[order], part[order]
    del order
    first = changes(found, "key", "doc", "start")
    found, part = found[first], part[first]
    first = changes(found, "key") | np.r_[True, np.diff(part) != 0]
    found["state"] = _group_sums(first) > 1
    settled, found, part = found[~first], found[first], part[first]
    yield from _packed(found, part, False)
    yield from _packed(settled, settled["doc"] % parts, True)


def _send_positions(parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent, waiting = [], 0
        for batch in batches:
            for doc, text, marked in zip(*(batch.column(c) for c in ("doc", "text", "blocks"))):
                start, size, state = (np.asarray(marked.values.field(k)) for k in range(3))
                compare = state & COMPARE > 0
                if not compare.any():
                    continue
                for rows, part in _positions(doc.as_py(), _bytes(text), start[compare], size[compare], parts):
                    if waiting + len(rows) > GATHERED:
                        yield from _settle_positions(sent, parts)
                        waiting = 0
                    sent.append((rows, part))
                    waiting += len(rows)
        yield from _settle_positions(sent, parts)
    return send


def _judge_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, settled = _unpacked(batches, POSITION)
    found = _distinct(found, "key")
    new = changes(found, "key")
    found = np.concatenate([found[(_group_sums(new) > 1) | (_group_sums(new, found["state"]) > 0)], settled])
    found = found[np.lexsort((found["start"], found["doc"]))]
    new = changes(found, "doc")
    new[1:] |= np.diff(found["start"].astype(np.int64)) > 1
    first = np.flatnonzero(new)
    last = np.r_[first, len(found)][1:] - 1
    start, stop = found["start"][first].astype(np.int64), found["start"][last].astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(found["doc"][first]), pa.array(start), pa.array((stop - start + 1).astype(np.int32))],
        ["doc", "start", "size"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, marked, runs in zip(*(batch.column(c) for c in ("doc", "text", "blocks", "runs"))):
            raw = _bytes(text)
            start, size, state = (np.asarray(marked.values.field(k)) for k in range(3))
            start, size = start[state & WHOLE > 0], size[state & WHOLE > 0]
            if runs.is_valid:
                start = np.r_[start, np.asarray(runs.values.field(0))]
                size = np.r_[size, np.asarray(runs.values.field(1))]
            edges = np.zeros(len(raw) + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + size + LENGTH - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
            rows.append({"doc": doc.as_py(), "kept": raw[~gone].tobytes(),
                         "spans": [{"start": a, "stop": b} for a, b in spans.reshape(-1, 2).tolist()]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("doc", pa.int64()), ("kept", pa.binary()),
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))]))


def text_hash(text: Column) -> Column:
    """A first id for each text."""
    return F.xxhash64(text)


def shared_hashes(texts: DataFrame) -> list[int]:
    """First ids that stand for several texts: of n texts, about n * n / 2**65."""
    second = F.xxhash64("text_sha256")
    found = texts.groupBy("doc").agg(F.min(second).alias("low"), F.max(second).alias("high"))
    return [row.doc for row in found.where("low < high").select("doc").collect()]


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id, n_bytes, text_sha256, spans, kept``.

    Every byte covered by a LENGTH-byte string that also starts elsewhere, in the same or another
    text, is removed; ``spans`` are the removed stretches and ``kept`` the rest, which may cut
    through a character.  ``kept`` is NULL where nothing is removed.  Overlaps count, strings
    never cross texts, and texts are judged as they came.  NULL is the empty text; texts shorter
    than LENGTH bytes stay.  Of texts that occur more than once, long ones vanish in every copy.
    Ids are only carried along and may be NULL or repeat.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = 4 * shuffles
    plain = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_hash(plain).alias("doc"), plain.alias("text"))
    slim = saved(texts.select("doc_id", "doc", F.octet_length("text").cast("long").alias("n_bytes"),
                              F.sha2("text", 256).alias("text_sha256")), "texts")
    shared = shared_hashes(slim)
    if shared:
        def own_id(sha256: Column) -> Column:
            return F.when(F.col("doc").isin(shared), F.xxhash64(sha256)).otherwise(F.col("doc"))
        slim, texts = slim.withColumn("doc", own_id(F.col("text_sha256"))), \
            texts.withColumn("doc", own_id(F.sha2("text", 256)))

    long = texts.where(F.octet_length("text") >= LENGTH)

    def gathered(packed: DataFrame, judge, schema: str) -> DataFrame:
        return packed.repartition(shuffles, "part").mapInArrow(judge, schema)

    states = gathered(long.select("doc", "text")
                      .mapInArrow(_send_blocks(parts), PACKED), _judge_blocks, STATES)
    marked = states.groupBy("doc", "start", "size").agg(F.bit_or("state").alias("state")) \
        .groupBy(F.col("doc").alias("of")).agg(F.collect_list(F.struct("start", "size", "state")).alias("blocks"))
    # One document stands for all copies of a text, so no text gathers its copies in one task.
    copies = slim.groupBy(F.col("doc").alias("of")).agg(F.max("doc_id").alias("chosen"), F.count("*").alias("n"))
    chosen = marked.join(copies, "of")
    squeezed = long.mapInArrow(_squeeze, "doc_id bigint, doc bigint, text binary")
    partial = saved(squeezed.join(chosen, (F.col("doc") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("chosen")))
                    .select("doc", "text", "blocks"), "marked_texts")
    runs = gathered(partial.mapInArrow(_send_positions(parts), PACKED), _judge_positions, RUNS) \
        .groupBy(F.col("doc").alias("of")).agg(F.collect_list(F.struct("start", "size")).alias("runs"))
    removed = partial.join(runs, F.col("doc") == F.col("of"), "left").select("doc", "text", "blocks", "runs") \
        .mapInArrow(_remove, "doc bigint, kept binary, spans array<struct<start:bigint,stop:bigint>>") \
        .where(F.size("spans") > 0).dropDuplicates(["doc"])
    results = saved(removed.select(F.col("doc").alias("of"), "kept", "spans"), "kept_bytes")
    several = saved(copies.where("n > 1").select(F.col("of").alias("copied")), "copied_texts")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("stop")))
    vanishes = F.col("copied").isNotNull() & (F.col("n_bytes") >= LENGTH)
    return slim.join(several, F.col("doc") == F.col("copied"), "left") \
        .join(results, F.col("doc") == F.col("of"), "left").select(
            "doc_id", "n_bytes", "text_sha256",
            F.when(vanishes, everything).otherwise(F.coalesce("spans", F.array().cast(
                "array<struct<start:bigint,stop:bigint>>"))).alias("spans"),
            F.when(vanishes, F.lit(b"")).otherwise(F.col("kept")).alias("kept"))
