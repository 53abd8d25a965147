"""Near-duplicate texts: an n-gram Jaccard join by parity sketches.

Every text is a set of word n-grams.  Sets of similarity ``s`` or more differ in few elements,
in at most ``(size a + size b) * (1 - s) / (1 + s)``.

1. Sets of similar size (a band) are hashed into more buckets than they may differ in, and the
   hashes in a bucket are XORed.  Similar sets agree in the buckets left over (pigeonhole), so only
   sets that share a bucket value are compared.  A set with so many empty buckets that it might
   agree in these alone also sends its smallest hashes, of which similar sets share one.
2. Sets that met are compared by bit sketches, into which each element toggles one bit: the
   Hamming distance is never more than the symmetric difference.  Of the pairs that pass, those
   that tie the group together without a circle are verified on the full sets.
3. If a pair fails there, others might still tie its groups; all pairs that pass and lie in
   different components are then verified too, which makes the components exact.

Copies are one set from the start, and no step emits all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.common import WORD_BREAKS, discard, in_slices, saved, ship_package
from feira.llm.components import components
from feira.llm.fingerprints import PIECE, changes, fingerprints

IS_BREAK = np.isin(np.arange(256), [ord(c) for c in WORD_BREAKS])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Bits of a sketch for each element in which two sets may differ.
SKETCH_BITS = 32
#: Bytes of text that a task turns into sets at once.
SLICE_BYTES = 1 << 20
#: Sets of a group that are compared in one go; larger groups are split into blocks of this size.
BLOCK = 1024


def mixed(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = x * np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
    return x


def word_hashes(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in lower case (A to Z), and the number of its text."""
    one, _ = fingerprints()
    text = LOWER[np.concatenate([part for t in texts for part in (t, [10])]).astype(np.uint8)]
    edge = np.diff(np.r_[True, IS_BREAK[text]].astype(np.int8))
    start, stop = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return mixed(one.of(one.sums(text), start, stop) + (stop - start).astype(np.uint64)), \
        np.searchsorted(ends, start, "right")


def _hashes(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of all texts, some texts at a time; long texts are cut between words."""
    waiting, total, first = [], 0, 0
    for i, text in enumerate(texts):
        if total + len(text) >= PIECE and waiting:
            hashes, of = word_hashes(waiting)
            yield hashes, of + first
            waiting, total, first = [], 0, i
        if len(text) < PIECE:
            waiting.append(text)
            total += len(text) + 1
            continue
        while len(text):
            cut = len(text) if len(text) < PIECE else int(np.flatnonzero(np.r_[True, IS_BREAK[text[:PIECE - 1]]])[-1])
            cut = cut or PIECE - 1  # a word longer than a piece is hashed in parts
            hashes, of = word_hashes([text[:cut]])
            yield hashes, of + i
            text = text[cut:]
        first = i + 1
    if waiting:
        hashes, of = word_hashes(waiting)
        yield hashes, of + first


def gram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, in order, and where each text's set starts (and ends)."""
    raw = [np.frombuffer(t.as_buffer(), np.uint8) if t.is_valid and len(t.as_buffer()) else
           np.zeros(0, np.uint8) for t in texts]
    found = [*_hashes(raw)] or [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    words, of = (np.concatenate(x) for x in zip(*found))
    counts = np.bincount(of, minlength=len(raw))
    starts = np.cumsum(counts) - counts
    place = np.arange(len(words)) - starts[of]
    grams, wide = words.copy(), np.minimum(n, counts[of])
    for i in range(1, n):
        more = np.flatnonzero(wide > i)
        more = more[place[more] + i < counts[of[more]]]
        grams[more] = mixed(grams[more] * np.uint64(31) + words[more + i])
    keep = place + wide <= counts[of]
    grams, of = grams[keep], of[keep]
    order = np.lexsort((grams, of))
    grams, of = grams[order], of[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
    return grams[new], np.searchsorted(of[new], np.arange(len(raw) + 1))


class Measure:
    """The similarity that links two sets, and what follows from it for their sizes."""

    def __init__(self, words: int, percent: int):
        self.words, self.percent = words, percent
        self.bounds = self.bands()
        self.differ = self.difference(2 * self.bounds[1:])
        self.spare = self.spare_buckets()

    def difference(self, sizes: np.ndarray) -> np.ndarray:
        """Most elements in which two linked sets of this total size differ."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def bands(self) -> np.ndarray:
        """Lower bounds of size bands; linked sets lie in the same or neighbouring bands."""
        bounds = [1]
        while bounds[-1] < 1 << 40:
            bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100 // self.percent)))
        return np.array(bounds)

    def spare_buckets(self) -> np.ndarray:
        """How many buckets of each band linked sets agree in at least, less one.

        About as many as stay empty in the band's smallest sets, so that few sets have more.
        """
        least, spare = np.r_[1, self.bounds[:-2]], np.zeros(len(self.differ), np.int64)
        for _ in range(6):
            buckets = self.differ + 1 + spare
            empty = buckets * np.exp(-least / buckets)
            spare = np.minimum(np.ceil(empty + np.sqrt(empty)).astype(np.int64), self.differ)
        return spare


def set_id(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number for each set, 0 for the empty one."""
    total = np.r_[np.uint64(0), np.cumsum(mixed(grams ^ np.uint64(0x5851F42D4C957F2D)))]
    return (total[starts[1:]] - total[starts[:-1]]).view(np.int64)


def bucket_values(grams, starts, measure: Measure) -> tuple[np.ndarray, np.ndarray]:
    """Values of which linked sets share one, and the set of each.

    They are the XORs of a set's buckets in its band and the next.  Sets that may agree with
    linked ones in empty buckets alone add their smallest hashes.
    """
    sizes = np.diff(starts)
    of = np.repeat(np.arange(len(sizes)), sizes)
    own = np.maximum(np.searchsorted(measure.bounds, sizes, "right") - 1, 0)
    values, owners, sparse = [], [], np.zeros(len(sizes), bool)
    for band in (own, own + 1):  # sets that meet in a band are smaller than its upper bound
        buckets = measure.differ[band] + 1 + measure.spare[band]
        bucket = ((grams >> np.uint64(32)) * buckets.astype(np.uint64)[of]) >> np.uint64(32)
        first = np.ones(len(grams), bool)
        first[1:] = (bucket[1:] != bucket[:-1]) | (of[1:] != of[:-1])
        first = np.flatnonzero(first)
        sparse |= buckets - np.bincount(of[first], minlength=len(sizes)) > measure.spare[band]
        if len(first):
            place = bucket[first] + (band[of[first]].astype(np.uint64) << np.uint64(40))
            values.append(mixed(np.bitwise_xor.reduceat(grams, first) + mixed(place)))
            owners.append(of[first])
    # Linked sets share percent % of either one, so not all of that can lie behind these hashes.
    smallest = sizes - -(-sizes * measure.percent // 100) + 1
    sent = np.flatnonzero(sparse[of] & (np.arange(len(grams)) - starts[of] < smallest[of]))
    values.append(mixed(grams[sent]))
    owners.append(of[sent])
    return np.concatenate(values), np.concatenate(owners)


def sketch(grams: np.ndarray, measure: Measure) -> bytes:
    """Bits that each element toggles; their number is a power of two, which halves fold into."""
    bits = 64
    while bits < SKETCH_BITS * measure.difference(2 * len(grams)):
        bits *= 2
    count = np.bincount((mixed(grams) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(count.astype(np.uint8) & 1, bitorder="little").tobytes()


def folded(sketches: np.ndarray, words: int) -> np.ndarray:
    """Sketches in rows of 64-bit words, made as short as ``words``."""
    while sketches.shape[1] > words:
        half = sketches.shape[1] // 2
        sketches = sketches[:, :half] ^ sketches[:, half:]
    return sketches


def _distances(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Hamming distances of pairs of sketches."""
    sizes = np.array([(len(x) // 8, len(y) // 8) for x, y in zip(a, b)]).reshape(-1, 2)
    out = np.zeros(len(a), np.int64)
    for pair in np.unique(sizes, axis=0):
        at = np.flatnonzero((sizes == pair).all(1))
        one, two = (folded(np.frombuffer(b"".join([x[i] for i in at]), "<u8").reshape(len(at), -1), pair.min())
                    for x in (a, b))
        out[at] = np.bitwise_count(one ^ two).sum(1)
    return out


def _rows(schema: dict[str, tuple[pa.DataType, object]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for t, v in schema.values()], [*schema])


def _describe(measure: Measure):
    """(row, doc_id, set, n_grams, sketch) of every text."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", SLICE_BYTES):
            grams, starts = gram_sets(batch.column("text"), measure.words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(set_id(grams, starts)),
                 pa.array(np.diff(starts).astype(np.int64)),
                 pa.array([sketch(grams[a:b], measure) for a, b in zip(starts, starts[1:])], pa.binary())],
                ["row", "doc_id", "set", "n_grams", "sketch"])
    return describe


def _send_values(measure: Measure, parts: int):
    """Bucket values of all sets with their set ids, packed by the part that compares them."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", SLICE_BYTES):
            grams, starts = gram_sets(batch.column("text"), measure.words)
            values, of = bucket_values(grams, starts, measure)
            pairs = np.stack([values, set_id(grams, starts)[of].view(np.uint64)], 1)
            part = (values % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((pairs[:, 1], pairs[:, 0], part))
            pairs, part = pairs[order], part[order]
            new = np.ones(len(pairs), bool)
            new[1:] = (pairs[1:] != pairs[:-1]).any(1)  # copies are one set
            pairs, part = pairs[new], part[new]
            at, first = np.unique(part, return_index=True)
            yield _rows({"part": (pa.int32(), at), "data": (pa.binary(), [
                x.tobytes() for x in np.split(pairs, first[1:])] if len(at) else [])})
    return send


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(value, set, low) of the sets that share a bucket value; ``low`` is the smallest of them."""
    data = b"".join([x for batch in batches for x in batch.column("data").to_pylist()])
    found = np.frombuffer(data, [("value", "<u8"), ("set", "<i8")])
    found = found[np.lexsort((found["set"], found["value"]))]
    found = found[changes(found, "value", "set")]
    new = changes(found, "value")
    first, group = np.flatnonzero(new), np.cumsum(new) - 1
    met = (np.bincount(group) > 1)[group] if len(found) else new
    yield _rows({"value": (pa.int64(), found["value"].view(np.int64)[met]), "set": (pa.int64(), found["set"][met]),
                 "low": (pa.int64(), found["set"][first[group]][met])})


def _full_sets(measure: Measure):
    """The n-grams of texts."""
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", SLICE_BYTES):
            grams, starts = gram_sets(batch.column("text"), measure.words)
            yield _rows({"set": (pa.int64(), set_id(grams, starts)),
                         "grams": (pa.binary(), [grams[a:b].tobytes() for a, b in zip(starts, starts[1:])])})
    return full


def _pass(measure: Measure):
    """Pairs whose sketches do not rule out a link."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _distances(*(batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b")))
            sizes = np.asarray(batch.column("n_a")) + np.asarray(batch.column("n_b"))
            ok = pa.array(apart <= measure.difference(sizes))
            yield batch.select(["a", "b"]).filter(ok)
    return check


def _verify(measure: Measure):
    """Pairs of sets that are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for one, two in zip(*(batch.column(c).to_pylist() for c in ("grams_a", "grams_b"))):
                both = np.concatenate([np.frombuffer(one, "<u8"), np.frombuffer(two, "<u8")])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                ok.append(100 * common >= measure.percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))
    return verify


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that come in the order of their ``group``, a batch or so at a time but no group in parts."""
    waiting = []
    for batch in batches:
        group = batch.column("group").to_numpy()
        last = int(np.searchsorted(group, group[-1])) if len(group) else 0
        if last or (waiting and len(group) and waiting[-1].column("group")[-1].as_py() != group[0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        if len(group):
            waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _compare(measure: Measure, every: bool):
    """Pairs of different components within groups that pass by their sketches.

    Rows come in the order of their group.  Unless ``every`` pair is asked for, each set names its
    nearest one only.  A group of two blocks is about the pairs between them.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            yield from compared(table)

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        value, ids, component, sizes, block, between = (table.column(c).to_numpy() for c in (
            "group", "set", "component", "n_grams", "block", "between"))
        sketches = table.column("sketch").to_pylist()
        words = np.array([len(x) // 8 for x in sketches])
        new = np.r_[True, value[1:] != value[:-1]]
        shortest = np.minimum.reduceat(words, np.flatnonzero(new))[np.cumsum(new) - 1]
        for width in np.unique(shortest):
            here = np.flatnonzero(shortest == width)
            bits = np.concatenate([folded(np.frombuffer(sketches[i], "<u8")[None], width) for i in here])
            left, found = np.arange(len(here)), []
            for step in range(1, len(here)):
                left = left[left + step < len(here)]
                left = left[value[here[left]] == value[here[left + step]]]
                if not len(left):
                    break
                a, b = here[left], here[left + step]
                apart = np.bitwise_count(bits[left] ^ bits[left + step]).sum(1, dtype=np.int64)
                ok = (component[a] != component[b]) & (apart <= measure.difference(sizes[a] + sizes[b]))
                ok &= ~between[a] | (block[a] != block[b])
                found.append(np.stack([ids[a[ok]], ids[b[ok]], apart[ok]], 1))
            if found:
                pairs = np.concatenate(found)
                if not every:
                    pairs = np.concatenate([pairs, pairs[:, [1, 0, 2]]])
                    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 2], pairs[:, 0]))]
                    pairs = pairs[np.unique(pairs[:, 0], return_index=True)[1]]
                pairs = np.unique(np.sort(pairs[:, :2], axis=1), axis=0)
                yield _rows({"a": (pa.int64(), pairs[:, 0]), "b": (pa.int64(), pairs[:, 1])})
    return compare


PAIRS = "a bigint, b bigint"


def open_values(placed: DataFrame, least: int) -> DataFrame:
    """(open, n): bucket values shared by ``least`` sets or more that are not all in one component.

    Sets that share one value often share more; of values with the same sets, one is enough.
    """
    same_sets = [F.bit_xor(F.xxhash64("set", F.lit(seed))).alias(f"sets_{seed}") for seed in (1, 2)]
    return placed.groupBy("value").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), *same_sets) \
        .where((F.col("low") < F.col("high")) & (F.col("n") >= least)) \
        .groupBy("n", "sets_1", "sets_2").agg(F.min("value").alias("open")).select("open", "n")


def _tied(texts: DataFrame, measure: Measure) -> DataFrame:
    """``row, doc_id, set, n_grams, tie`` of saved ``(row, doc_id, text)``; linked texts have one tie.

    Rows are told apart by ``row``, since ids may be missing or stand for several texts.
    """
    spark = texts.sparkSession
    ship_package(spark)
    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slim = saved(texts.mapInArrow(_describe(measure), "row bigint, doc_id bigint, set bigint, n_grams bigint, sketch binary"), "sets")
    met = saved(texts.select("text").mapInArrow(_send_values(measure, 4 * shuffles), "part int, data binary")
                .repartition(shuffles, "part").mapInArrow(_meet, "value bigint, set bigint, low bigint"), "met")

    # One text for each set that met another.
    chosen = saved(met.select("set").distinct().join(slim.groupBy("set").agg(F.min("row").alias("row")), "set"), "chosen")
    sketches = saved(slim.join(chosen.select("row"), "row", "left_semi").select("set", "n_grams", "sketch"), "sketches")

    def with_both(pairs: DataFrame, of: DataFrame, **columns: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(of.select(F.col("set").alias(side), *[
                F.col(c).alias(f"{short}_{side}") for short, c in columns.items()]), side)
        return pairs

    def verified(pairs: DataFrame) -> DataFrame:
        """The linked ones of some saved pairs; only these pairs' texts are turned into n-grams.

        The rows to read are saved first: Spark then knows their size before it plans the join, and
        moves no texts while the list is small enough to send around.
        """
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        rows = saved(chosen.join(wanted, "set", "left_semi").select("row"), "rows")
        full = saved(texts.join(rows, "row", "left_semi").select("text")
                     .mapInArrow(_full_sets(measure), "set bigint, grams binary"), "full_sets")
        links = saved(with_both(pairs, full, grams="grams").mapInArrow(_verify(measure), PAIRS), "links")
        discard(rows, full)
        return links

    first = met.where("low < set").select(F.col("low").alias("a"), F.col("set").alias("b")).distinct()
    tried = [saved(with_both(first, sketches, n="n_grams", sketch="sketch").mapInArrow(_pass(measure), PAIRS), "pairs")]
    links, undecided = verified(tried[0]), met
    for every in (False, True):
        ties = components(links)
        placed = undecided.join(ties, F.col("set") == F.col("node"), "left") \
            .select("value", "set", F.coalesce("component", "set").alias("component"))
        # The smallest set of a group has been compared with all others, unless it was left out since.
        open_groups = open_values(placed, 2 if every else 3).select("open", F.ceil(F.col("n") / BLOCK).alias("blocks"))
        # Every block of a group meets each other one, and itself, in a group of its own.
        own, other = F.col("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
        pairs = placed.join(open_groups, F.col("value") == F.col("open")) \
            .withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks"))).select("*", other) \
            .select(F.xxhash64("value", F.least(own, "other"), F.greatest(own, "other")).alias("group"),
                    (own != F.col("other")).alias("between"), "block", "set", "component") \
            .join(sketches, "set").select("group", "between", "block", "set", "component", "n_grams", "sketch") \
            .repartition(shuffles, "group").sortWithinPartitions("group") \
            .mapInArrow(_compare(measure, every), PAIRS).distinct()
        tried.append(saved(pairs, "pairs"))
        more = verified(tried[-1])
        # A set that named no nearest one has no pair that passes, and later steps leave it out.
        undecided = met.join(tried[-1].select(F.explode(F.array("a", "b")).alias("set")).distinct(), "set", "left_semi")
        all_links = saved(links.unionByName(more).distinct(), "links")
        discard(links, more)
        links = all_links

    ties = components(links)
    owners = saved(slim.join(ties, F.col("set") == F.col("node"), "left").select(
        "row", "doc_id", "set", "n_grams", F.coalesce("component", "set").alias("tie")), "owners")
    discard(slim, met, chosen, sketches, links, *tried)
    return owners


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id``.

    Two texts are linked if the sets of their ``words``-grams have ``percent`` % of their union in
    common or more; ``component_id`` is the smallest id reachable by links.  Words are split at
    white space, with A to Z in lower case; a shorter text is one n-gram.  NULL, empty and blank
    texts have no n-grams and are alone, as a component of their own id.  NULL ids count as larger
    than any other.  Equal ids stand for one document each time they occur.
    """
    texts = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("doc_id"),
                              F.col(text_column).alias("text")), "texts")
    owners = _tied(texts, Measure(words, percent))
    smallest = saved(owners.groupBy(F.col("tie").alias("of")).agg(F.min("doc_id").alias("low")), "smallest")
    return owners.join(smallest, F.col("tie") == F.col("of")).select(
        "doc_id", F.col("n_grams").alias("n_shingles"),
        F.when(F.col("n_grams") == 0, F.col("doc_id")).otherwise(F.col("low")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The documents without near-duplicates of others: of each component, one with the smallest id stays.

    Links are those of ``near_duplicates``; a document without an id stays if its component has none.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "documents")
    owners = _tied(rows.select("row", F.col("doc")[id_column].cast("long").alias("doc_id"),
                               F.col("doc")[text_column].alias("text")), Measure(words, percent)).where("n_grams > 0")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "set", "row"))
    stays = saved(owners.groupBy(F.col("tie").alias("of")).agg(first["row"].alias("stays")), "stays")
    dropped = saved(owners.join(stays, F.col("tie") == F.col("of")).where("row <> stays").select("row"), "dropped")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
