"""Even sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns several points of a ring of cells; a row's key hashes to a cell and belongs to
the next point clockwise.  A shard takes rows until it is full; rows beyond that continue
clockwise to the next shard with room.  Shards can be full only at the same count, so row counts
differ by one at most, and most rows stay where plain consistent hashing puts them.

Rows are counted per cell first.  Those counts, one number per ring cell and so bounded by the
ring's size, decide how many rows of each cell go to which shard; every row then finds its shard
from its rank in its cell.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.common import running_total, saved

RING_CELLS = 4096
#: Parts that a cell is ranked in, so that one key holding many rows is not one task's work.
CELL_PARTS = 16


def ring_owners(shards: int, points: int, cells: int = RING_CELLS) -> list[list[int]]:
    """For each ring cell, all shards in the order in which they follow clockwise."""
    at: dict[int, list[int]] = {}
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.md5(f"{shard}/{point}".encode()).digest()
            at.setdefault(int.from_bytes(digest[:8], "big") % cells, []).append(shard)
    owners: list[list[int]] = [[]] * cells
    following: list[int] = []
    for cell in [*range(cells - 1, -1, -1)] * 2:
        here = at.get(cell, [])
        following = list(dict.fromkeys([*here, *following]))
        owners[cell] = following
    return owners


def fill_shards(counts: dict[int, int], shards: int, points: int) -> list[dict]:
    """Pieces of cells: the ranks ``first`` to ``last`` of a cell go to ``shard`` from ``slot`` on."""
    total, owners = sum(counts.values()), ring_owners(shards, points)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    placed = dict.fromkeys(counts, 0)
    pieces = []

    def place(cell: int, shard: int) -> None:
        take = min(counts[cell] - placed[cell], room[shard] - filled[shard])
        if take > 0:
            pieces.append({"in_cell": cell, "first": placed[cell], "last": placed[cell] + take - 1,
                           "shard": shard, "start": filled[shard]})
            placed[cell] += take
            filled[shard] += take

    for cell in sorted(counts):
        place(cell, owners[cell][0])
    for cell in sorted(counts):
        for shard in owners[cell][1:]:
            place(cell, shard)
    return pieces


def assign_shards(rows: DataFrame, key: str, shards: int = 16, points: int = 64) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2, ... in each shard).

    Shards differ by one row at most.  NULL keys share one place on the ring; rows with equal
    keys may be split where a shard fills up.  With fewer rows than shards, some stay empty.
    Repeated rows each get a slot.  Columns named ``shard`` or ``slot`` are replaced.
    ``rows`` should be narrow: they are shuffled once.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")])
    placed = saved(rows.select(
        row.alias("row"),
        F.pmod(F.xxhash64(F.lit("ring"), F.col(key)), F.lit(RING_CELLS)).cast("int").alias("cell"),
        F.pmod(F.xxhash64(row), F.lit(CELL_PARTS)).cast("int").alias("part"),
        F.xxhash64(F.lit("order"), row).alias("place"), F.lit(1).alias("one")), "ring_rows")
    counts = {at["cell"]: at["count"] for at in placed.groupBy("cell").count().collect()}
    kind = "array<struct<in_cell:int,first:bigint,last:bigint,shard:int,start:bigint>>"
    pieces = rows.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(fill_shards(counts, shards, points))), kind)))
    ranked = running_total(placed, "cell", "part", ["place", "row"], "one", "rank")
    return ranked.join(F.broadcast(pieces), (F.col("cell") == F.col("in_cell"))
                       & F.col("rank").between(F.col("first"), F.col("last"))) \
        .select("row.*", "shard", (F.col("start") + F.col("rank") - F.col("first")).alias("slot"))
