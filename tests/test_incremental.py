"""Incremental item merges: high-water mark, upsert, reruns, restarts, full-refresh equality."""

import datetime as dt
import os

from pyspark.sql import functions as F

from feira.plans import incremental, staging
from feira.session import new_run_dir
from feira.sources.raw import read_table

COLS = ("item_id bigint, pedido_id bigint, cliente_id bigint, produto_id bigint, data_item string, "
        "quantidade bigint, valor_unitario double, _ingestion_date date, _ingestion_run_id string")
D1, D2, D3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)


def item(k, day, when="2026-03-01 10:00:00", q=1):
    return (k, 100 + k, 7, 9, when, q, 10.0, day, "r")


def test_upsert_replaces_and_inserts(spark):
    root = new_run_dir(spark, "t_items")
    raw = spark.createDataFrame([item(1, D1), item(2, D1), item(2, D2, "2026-03-02 08:00:00"), item(3, D2)], COLS)
    out = {r.item_id: r for r in incremental.merge_new_days(spark, raw, root).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[2].data_item.replace(tzinfo=None) == dt.datetime(2026, 3, 2, 8)
    assert out[2]._ingestion_date == D2


def test_strict_mark_skips_reload_inclusive_takes_it(spark):
    root = new_run_dir(spark, "t_mark")
    raw = spark.createDataFrame([item(1, D1), item(2, D2)], COLS)
    incremental.merge_new_days(spark, raw, root)
    reload = spark.createDataFrame([item(2, D2, q=5)], COLS)
    strict = incremental.merge_batch(spark, reload, root)
    assert {r.item_id: r.quantidade for r in strict.collect()} == {1: 1, 2: 1}
    inclusive = incremental.merge_batch(spark, reload, root, inclusive=True).collect()
    assert {r.item_id: r.quantidade for r in inclusive} == {1: 1, 2: 5}
    again = incremental.merge_batch(spark, reload, root, inclusive=True).collect()
    assert sorted(again, key=str) == sorted(inclusive, key=str)


def test_item_moving_day_leaves_no_copy(spark):
    root = new_run_dir(spark, "t_move")
    raw = spark.createDataFrame([item(1, D1, "2025-01-01 10:00:00"), item(1, D2, "2025-06-01 10:00:00")], COLS)
    out = incremental.merge_new_days(spark, raw, root).collect()
    assert len(out) == 1 and out[0].data_item.month == 6


def test_restart_resumes_and_rerun_changes_nothing(spark):
    root = new_run_dir(spark, "t_restart")
    rows = [item(1, D1), item(2, D2), item(3, D3), item(1, D3, q=4)]
    raw = spark.createDataFrame(rows, COLS)
    incremental.merge_new_days(spark, raw.where(F.col("_ingestion_date") <= D2), root)
    resumed = incremental.merge_new_days(spark, raw, root).collect()
    assert {r.item_id: r.quantidade for r in resumed} == {1: 4, 2: 1, 3: 1}
    rerun = incremental.merge_new_days(spark, raw, root).collect()
    assert sorted(rerun, key=str) == sorted(resumed, key=str)
    merges = spark.read.parquet(f"{root}/merges").orderBy("ingestion_date").collect()
    assert [m.ingestion_date for m in merges] == [D1, D2, D3]


def test_day_by_day_equals_full_refresh(spark):
    raw = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "itens_pedido")
    merged = incremental.merge_new_days(spark, raw, new_run_dir(spark, "t_full"))
    full = staging.stage_items(raw)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_backfill_then_daily_merges_equal_day_by_day(spark):
    raw = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "itens_pedido")
    days = sorted(r[0] for r in raw.select("_ingestion_date").distinct().collect())
    root = new_run_dir(spark, "t_backfill")
    incremental.merge_new_days(spark, raw.where(F.col("_ingestion_date") <= days[-3]), root, backfill=True)
    out = incremental.merge_new_days(spark, raw, root, backfill=True).collect()
    merges = spark.read.parquet(f"{root}/merges").select("ingestion_date").collect()
    assert sorted(r[0] for r in merges) == days
    full = staging.stage_items(raw).collect()
    assert sorted(out, key=str) == sorted(full, key=str)
