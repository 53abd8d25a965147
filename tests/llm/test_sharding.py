from collections import Counter, defaultdict

from feira.llm import sharding


def test_row_counts_differ_by_one_and_slots_have_no_gaps(spark, odd_docs):
    found = sharding.assign_shards(odd_docs.select("doc_id", "text", "shard"), "doc_id", shards=5)
    assert found.columns == ["doc_id", "text", "shard", "slot"]
    rows = found.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == \
        Counter((r.doc_id, r.text) for r in odd_docs.collect())
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_key_may_hold_most_rows(spark):
    rows = spark.range(1000).selectExpr("if(id < 900, 7, id) as doc_id", "id as n")
    counts = sharding.assign_shards(rows, "doc_id", shards=16).groupBy("shard").count().collect()
    assert {r["count"] for r in counts} == {62, 63}


def test_most_rows_stay_when_rows_are_added(spark):
    def placed(n):
        rows = sharding.assign_shards(spark.range(n).toDF("doc_id"), "doc_id", points=256).collect()
        return {r.doc_id: r.shard for r in rows}

    before, after = placed(4000), placed(4400)
    assert sum(before[i] == after[i] for i in before) > 0.8 * len(before)


def test_fewer_rows_than_shards_and_none(spark, no_docs):
    few = sharding.assign_shards(spark.range(3).toDF("doc_id"), "doc_id").collect()
    assert len({r.shard for r in few}) == 3 and {r.slot for r in few} == {0}
    assert sharding.assign_shards(no_docs, "doc_id").count() == 0


def test_overflow_goes_to_the_next_shard_clockwise():
    owners = sharding.ring_owners(4, 8)
    pieces = sharding.fill_shards({10: 9, 2000: 1}, 4, 8)
    assert [p["shard"] for p in pieces if p["in_cell"] == 10][0] == owners[10][0]
    assert sum(p["last"] - p["first"] + 1 for p in pieces) == 10
