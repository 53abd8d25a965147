"""Withdrawal of one day's item load from raw and staged tables."""

import datetime as dt

from feira.plans import staging, withdrawal
from feira.plans.incremental import StagedItems, merge_new_days
from feira.schemas import ITENS_PEDIDO
from feira.session import new_run_dir
from feira.sources import sinks

DAYS = [dt.date(2026, 3, d) for d in (2, 3, 4)]


def item(key, quantity, day):
    return (key, 10 * key, 1, 1, "2026-03-01", quantity, 2.5, day, "run")


ROWS = [item(1, 1, DAYS[0]), item(2, 1, DAYS[0]), item(3, 1, DAYS[0]),
        item(2, 2, DAYS[1]), item(3, 2, DAYS[1]), item(4, 2, DAYS[1]),  # the faulty day
        item(3, 3, DAYS[2]), item(5, 3, DAYS[2]), item(5, 3, DAYS[2])]


def lake(spark):
    root = new_run_dir(spark, "t_withdrawal")
    table = spark.createDataFrame(ROWS, ITENS_PEDIDO)
    sinks.load_day(table, f"{root}/raw")
    merge_new_days(spark, table, f"{root}/staged")
    return f"{root}/raw", StagedItems(spark, f"{root}/staged")


def quantities(items):
    return {r.item_id: r.quantidade for r in items.collect()}


def test_tables_stand_as_if_the_day_had_never_arrived(spark):
    raw, staged = lake(spark)
    assert quantities(staged.current()) == {1: 1, 2: 2, 3: 3, 4: 2, 5: 3}
    for _ in range(2):
        assert quantities(withdrawal.withdraw_load(spark, raw, staged, DAYS[1])) == {1: 1, 2: 1, 3: 3, 5: 3}
    left = withdrawal.read_items(spark, raw)
    assert {r[0] for r in left.select("_ingestion_date").distinct().collect()} == {DAYS[0], DAYS[2]}
    assert sorted(map(tuple, staging.stage_items(left).collect())) == sorted(map(tuple, staged.current().collect()))


def test_a_stopped_withdrawal_is_finished_by_the_next(spark):
    raw, staged = lake(spark)
    sinks.load_day(withdrawal.read_items(spark, raw).limit(0), raw, day=DAYS[1])
    assert quantities(withdrawal.withdraw_load(spark, raw, staged, DAYS[1])) == {1: 1, 2: 1, 3: 3, 5: 3}


def test_one_day_alone_is_never_chosen(spark):
    table = spark.createDataFrame(ROWS, ITENS_PEDIDO)
    assert withdrawal.second_latest_day(table) == DAYS[1]
    assert withdrawal.second_latest_day(table.where(table._ingestion_date == DAYS[0])) is None
