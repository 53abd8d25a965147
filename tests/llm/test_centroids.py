import math
import random

from feira.llm import centroids

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, id string, vector string"


def grouped(rows, count, rounds, seed="2"):
    """The same clustering, one vector and one number at a time."""
    import hashlib
    kept = [(i, [math.floor(16 * x) for x in v]) for i, v in rows
            if v and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    named = [r for r in kept if r[0] is not None]
    start = sorted(named, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centers = [v for _, v in start[:count]]

    def closest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(centers))

    for _ in range(rounds):
        near = [closest(v)[1] for _, v in kept]
        for i in range(len(centers)):
            if of := [v for (_, v), n in zip(kept, near) if n == i]:
                centers[i] = [sum(x) // len(of) for x in zip(*of)]
    return sorted(((i, closest(v)[1], closest(v)[0]) for i, v in kept), key=str), centers


def test_clusters_match_a_plain_count(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 4, 0.4) for _ in range(3)]) for i in range(200)]
    rows = [(i, [float(f"{x:.3f}") for x in v]) for i, v in rows] + [(7, [0.5, 0.5, 0.5])] * 3
    rows += [(300, None), (301, []), (302, [1.0, 2.0]), (303, [1.0, None, 2.0]), (304, [1.0, math.nan, 2.0]),
             (305, [math.inf, 0.0, 0.0]), (None, [0.25, 0.25, 0.25])]
    table = spark.createDataFrame([(i, v, "c", "i", "v") for i, v in rows], SCHEMA.replace("float", "double")).repartition(5)
    members, found = centroids.clusters(table, count=6, rounds=3, dimensions=3, scale=16)
    expected, centers = grouped(rows, 6, 3)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in members.collect()), key=str) == expected
    found = {r.cluster: r for r in found.collect()}
    assert [found[i].centroid for i in range(6)] == centers
    for i, row in found.items():
        assert row.cluster_inertia == sum(d for _, c, d in expected if c == i)
        assert row["size"] == sum(c == i for _, c, _ in expected)


def test_few_or_no_vectors_and_huge_numbers(spark):
    table = spark.createDataFrame([(1, [3e38, 0.0], "", "", ""), (2, [-3e38, 0.0], "", "", "")], SCHEMA)
    members, found = centroids.clusters(table, dimensions=2)
    assert sorted(r.distance for r in members.collect()) == [0, 0] and found.count() == 2
    members, found = centroids.clusters(table, count=1, rounds=0, dimensions=2)
    assert 0 < max(r.distance for r in members.collect()) < 2 ** 63
    members, found = centroids.clusters(table.limit(0))
    assert members.count() == 0 and found.count() == 0
