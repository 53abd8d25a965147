"""Chances of buying again, for made-up customers of two kinds."""

import datetime as dt
import random

from pyspark.sql import functions as F

from feira.plans import repurchase

ITEMS = "cliente_id bigint, data_item timestamp"
START = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)


def items(spark, rows):
    return spark.createDataFrame([(c, None if day is None else START + dt.timedelta(days=day)) for c, day in rows], ITEMS)


def test_regular_customers_rate_above_those_who_left(spark):
    rng = random.Random(1)
    regular = [(c, day + rng.randrange(10)) for c in range(100) for day in range(0, 500, 20)]
    left = [(c, start + day) for c in range(100, 200) for start in [rng.randrange(380)] for day in (0, 9, 14)]
    odd = [(None, 3), (300, None), (301, 600)]
    cutoff = (START + dt.timedelta(days=440)).date()
    found = {r.cliente_id: r.prob_compra for r in
             repurchase.predict_repurchase(items(spark, regular + left + odd), cutoff).collect()}
    assert set(found) == set(range(200)) and all(0 <= p <= 1 for p in found.values())
    assert min(found[c] for c in range(100)) > max(found[c] for c in range(100, 200))
    # What happens after the cutoff day must not matter.
    known = [(c, day) for c, day in regular + left if day <= 440]
    again = {r.cliente_id: r.prob_compra for r in repurchase.predict_repurchase(items(spark, known), cutoff).collect()}
    assert set(again) == set(found) and all(abs(again[c] - found[c]) < 1e-6 for c in found)


def test_few_customers_share_one_chance(spark):
    found = repurchase.predict_repurchase(items(spark, [(1, 0), (1, 100), (2, 10), (3, 200)])).collect()
    assert {r.cliente_id for r in found} == {1, 2} and len({r.prob_compra for r in found}) == 1
    assert repurchase.predict_repurchase(items(spark, [])).count() == 0


def test_items_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(customer):
        read.add(1)
        return customer

    rows = [(c, day) for c in range(60) for day in range(c % 7, 500 if c % 2 else 200, 25)]
    table = items(spark, rows).withColumn("cliente_id", counted.asNondeterministic()("cliente_id"))
    assert repurchase.predict_repurchase(table).count() == 60
    assert read.value == len(rows)


def test_rating_sends_no_model_to_tasks(spark):
    rows = [(c, day) for c in range(60) for day in range(c % 7, 500 if c % 2 else 200, 25)]
    plan = repurchase.predict_repurchase(items(spark, rows))._jdf.queryExecution().toString()
    assert "EXP" in plan and "UDF" not in plan
