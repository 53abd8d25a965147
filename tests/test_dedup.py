"""Latest-row dedup: ordering, ties, NULL keys and independence from input order."""

import datetime as dt
import random

from feira.operators.dedup import dedup_latest

SCHEMA = "k bigint, day date, updated string, v string"
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_latest_day_wins_over_later_update(spark):
    rows = [(1, D1, "2024-01-01 12:00", "old"), (1, D2, "2024-01-02 09:00", "new")]
    out = dedup_latest(spark.createDataFrame(rows, SCHEMA), ["k"], ["day", "updated"]).collect()
    assert [r.v for r in out] == ["new"]


def test_ties_break_on_remaining_columns_descending_nulls_last(spark):
    rows = [(1, D1, "a", None), (1, D1, "a", "x"), (1, D1, "a", "y"), (2, D1, None, "z"),
            (2, D1, "b", None), (None, D2, "q", "q")]
    out = {r.k: (r.updated, r.v) for r in
           dedup_latest(spark.createDataFrame(rows, SCHEMA), ["k"], ["day"]).collect()}
    assert out == {1: ("a", "y"), 2: ("b", None)}


def test_input_order_does_not_matter(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 30), rng.choice([D1, D2]), rng.choice(["a", "b", None]),
             rng.choice(["x", "y", None])) for _ in range(400)]
    first = dedup_latest(spark.createDataFrame(rows, SCHEMA), ["k"], ["day"]).collect()
    rng.shuffle(rows)
    second = dedup_latest(spark.createDataFrame(rows, SCHEMA).repartition(5), ["k"], ["day"]).collect()
    assert sorted(first) == sorted(second)
    assert len(first) == len({r[0] for r in rows})
