"""Loads: day replacement, appends, key-range extraction, archives, day reads."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feira.plans import loads
from feira.session import new_run_dir
from feira.sources import sinks
from feira.sources.raw import read_raw_day

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
COLS = "k bigint, v string, _ingestion_date date"


def test_reloading_a_day_replaces_only_that_day(spark):
    root = f"{new_run_dir(spark, 't_load')}/raw"
    sinks.load_day(spark.createDataFrame([(1, "a", D1), (2, "b", D1)], COLS), root)
    sinks.load_day(spark.createDataFrame([(3, "c", D2), (4, "d", D2)], COLS), root)
    sinks.load_day(spark.createDataFrame([(5, "e", D2)], COLS), root)
    sinks.load_day(spark.createDataFrame([(5, "e", D2)], COLS), root)
    got = sorted((r.k, r._ingestion_date) for r in spark.read.schema(COLS).parquet(root).collect())
    assert got == [(1, D1), (2, D1), (5, D2)]


def test_append_is_not_idempotent(spark):
    root = f"{new_run_dir(spark, 't_append')}/t"
    batch = spark.createDataFrame([(1, "a", D1)], COLS)
    sinks.load_append(batch, root)
    report = sinks.load_append(batch, root)
    assert report["rows"] == 1 and spark.read.parquet(root).count() == 2


def test_land_files_bounds_rows_per_file(spark):
    landing = new_run_dir(spark, "t_land")
    df = spark.range(2500).select(F.col("id").alias("k"))
    report = sinks.land_files(df, landing, "t", D1, "run000000001", rows_per_file=1000)
    files = [f for f in spark.read.parquet(report["path"]).inputFiles()]
    assert report["rows"] == 2500 and len(files) >= 3
    assert "/t/dt=2024-01-01/run_id=run000000001" in report["path"]


@settings(max_examples=60, deadline=None)
@given(st.integers(-1000, 1000), st.integers(0, 2000), st.integers(1, 20))
def test_key_ranges_cover_each_key_once(low, width, pieces):
    high = low + width
    preds = sinks.key_range_predicates("k", low, high, pieces)
    assert preds[-1] == "k IS NULL"
    for key in range(low, high + 1, max(1, width // 50)):
        hits = sum(eval(p.replace("k IS NOT NULL", "True").replace("AND", "and")
                        .replace("k", str(key))) for p in preds[:-1])
        assert hits == 1


def test_extract_returns_every_row_once(spark):
    rows = [(i if i % 7 else None, f"v{i}") for i in range(300)] + [(5, "v5")]
    src = spark.createDataFrame(rows, "k bigint, v string")
    for pieces in (1, 3, 16):
        out = sinks.extract_table(spark, src, "k", pieces=pieces)
        assert sorted(out.collect(), key=str) == sorted(src.collect(), key=str)


def test_read_raw_day_prunes_to_the_latest_day(spark):
    root = f"{new_run_dir(spark, 't_day')}/raw"
    sinks.load_day(spark.createDataFrame([(1, "a", D1), (2, "b", D2), (2, "b", D2)], COLS), root)
    df = spark.read.schema(COLS).parquet(root)
    day = read_raw_day(df)
    assert sorted(r.k for r in day.collect()) == [2, 2]
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_ingestion_date" in plan


def test_archive_failure_only_warns(spark):
    pages = spark.createDataFrame([(1, "u", dt.datetime(2026, 3, 9, 6), "<p>x</p>")],
                                  "page_id bigint, url string, fetched_at timestamp, html string")
    assert sinks.archive_pages(pages, "/proc/not-writable/archive") is False
    root = f"{new_run_dir(spark, 't_archive')}/a"
    assert sinks.archive_pages(pages, root) and sinks.archive_pages(pages, root)
    assert spark.read.parquet(root).count() == 1


def test_materialize_publishes_versions_and_views(spark):
    from feira.sources.versions import VersionedTable

    root = f"{new_run_dir(spark, 't_pub')}/mart"
    first = spark.createDataFrame([(1, "a", D1)], COLS)
    second = spark.createDataFrame([(2, "b", D2), (3, "c", D2)], COLS)
    sinks.materialize(spark, first, "t_pub_mart", root, "000001")
    sinks.materialize(spark, second, "t_pub_mart", root, "000002", partition_by=["_ingestion_date"],
                      cluster_by=["k"])
    table = VersionedTable(spark, root)
    assert table.versions() == ["000001", "000002"]
    assert sorted(r.k for r in spark.table("t_pub_mart").collect()) == [2, 3]
    assert [r.k for r in table.read("000001").collect()] == [1]
    spark.createDataFrame([(9, "z", D2)], COLS).write.parquet(f"{root}/v=000003/_temporary_half")
    assert table.latest() == "000002"


def test_landing_a_fetch_run_again_replaces_its_records(spark):
    at = dt.datetime(2026, 3, 9, 6, tzinfo=dt.UTC)
    orders = [{"pedido_id": 1, "status": "pago"}, {"pedido_id": 2, "status": None, "cliente_id": 3}]
    rows = [(1, "000123456789", 1, at, 200, json.dumps({"data": orders, "total_records": 2})),
            (2, "000123456789", 2, at, 500, "{}"), (3, "000123456789", 3, at, 200, "broken"), (4, "b", 1, at, None, None)]
    pages = spark.createDataFrame(
        rows, "page_id bigint, run_id string, page int, fetched_at timestamp, http_status int, body string")
    root = new_run_dir(spark, "t_api")
    for _ in range(2):
        landed, metrics, rejected = loads.land_api_orders(spark, pages, f"{root}/landing", f"{root}/raw")
        assert sorted(r.pedido_id for r in landed.collect()) == [1, 2]
        found = {r.run_id: r for r in metrics.collect()}
        assert metrics.count() == 2 and set(found) == {"000123456789", "b"}
        run = found["000123456789"]
        assert (run.pages_read, run.rows_loaded, run.total_records) == (1, 2, 2)
        assert (run.null_pedido_id, run.null_status, run.null_cliente_id, run.null_quantidade) == (0, 1, 1, 2)
        assert sorted((r.page_id, r.reason) for r in rejected.collect()) == [(2, "http_status"), (3, "no_data"), (4, "http_status")]


def test_loading_a_fetch_day_again_replaces_offers_and_quarantined_pages(spark):
    root = new_run_dir(spark, "t_offers")
    good, bad = "<p data-product=Mouse>10,50</p>", "<p>volte logo</p>"  # made-up pages

    def load(*days_and_html):
        rows = [(i, "u", dt.datetime(2026, 3, day, 6, tzinfo=dt.UTC), html) for i, (day, html) in enumerate(days_and_html)]
        pages = spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, html string")
        offers, rejected = loads.land_competitor_offers(spark, pages, f"{root}/offers", f"{root}/rejected", "run1")
        return (sorted(r._ingestion_date.day for r in offers.collect()),
                sorted((r._ingestion_date.day, r.reason) for r in rejected.collect()))

    assert load((9, good), (9, bad), (10, good)) == ([9, 10], [(9, "no_offers")])
    assert load((9, good), (9, bad)) == ([9, 10], [(9, "no_offers")])
    assert load((9, bad), (10, good), (10, None)) == ([10], [(9, "no_offers"), (10, "no_html")])
    assert load((9, good), (10, good)) == ([9, 10], [])
