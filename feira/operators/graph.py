"""Connected components of an id-to-identifier graph.

Ids are linked when they share an identifier (a tax id, an email); groups are the connected
components, so linking is transitive.  Components are found by min-label propagation on the
bipartite graph: every identifier takes the smallest label among its ids, every id the
smallest label among its identifiers, until no label changes.  Each round is two
aggregations that combine map-side, so an identifier shared by a third of all ids costs one
partial minimum per task; lineage is cut by a reliable checkpoint every round, so a lost
executor recomputes at most one round.  Rounds needed grow with the graph's diameter, which
for identity links is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, node: str = "node", identifier: str = "identifier",
                         max_rounds: int | None = None) -> DataFrame:
    """(node, component) for every node in ``links``; component = smallest node id in it.

    Runs until no label changes; ``max_rounds`` only turns a runaway into an error, never into
    a partial answer.
    """
    edges = links.select(F.col(node).alias("node"), F.col(identifier).alias("ident")) \
        .where(F.col("node").isNotNull() & F.col("ident").isNotNull()).distinct().checkpoint()
    labels = edges.groupBy("node").agg(F.col("node").alias("label")).select("node", "label")
    rounds = 0
    while True:
        rounds += 1
        ident_label = (edges.join(labels, "node").groupBy("ident").agg(F.min("label").alias("label")))
        new = (edges.join(ident_label, "ident").groupBy("node").agg(F.min("label").alias("label")))
        new = new.checkpoint()
        settled = new.join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") < F.col("old")).isEmpty()
        labels = new
        if settled:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"labels still changing after {rounds} rounds")
    return labels.select(F.col("node").alias(node), F.col("label").alias("component"))
