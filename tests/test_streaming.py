"""Streaming jobs equal their batch results under any micro-batch split and restarts."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feira.plans import history, marts, staging
from feira.schemas import CLIENTES, ITENS_PEDIDO, PAGINAS_API
from feira.session import new_run_dir
from feira.sources.raw import read_table
from feira.sources.upsert_table import UpsertTable, path_exists
from feira.sources.versions import VersionedTable
from feira.streaming import core, customers, items, pages


def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def land_by_day(spark, df, folder, days=None):
    """Write each ingestion day as its own file, in day order (made-up arrival)."""
    all_days = sorted(r[0] for r in df.select("_ingestion_date").distinct().collect())
    for day in days or all_days:
        (df.where(F.col("_ingestion_date") == day).coalesce(1).write.mode("append").parquet(folder))
    return all_days


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_items_upsert_with_restart_equals_batch(spark):
    itens = read_table(spark, tables(), "itens_pedido").select(*ITENS_PEDIDO.fieldNames())
    source, root = new_run_dir(spark, "src_items"), new_run_dir(spark, "stream_items")
    days = sorted(r[0] for r in itens.select("_ingestion_date").distinct().collect())
    land_by_day(spark, itens, source, days[:3])
    items.stream_items_upsert(spark, source, root, max_files_per_trigger=1)
    land_by_day(spark, itens, source, days[3:])
    out = items.stream_items_upsert(spark, source, root, max_files_per_trigger=2)
    assert same(out, staging.stage_items(itens))


def test_late_older_rows_never_replace_newer(spark):
    itens = read_table(spark, tables(), "itens_pedido").select(*ITENS_PEDIDO.fieldNames())
    source, root = new_run_dir(spark, "src_rev"), new_run_dir(spark, "stream_rev")
    days = sorted(r[0] for r in itens.select("_ingestion_date").distinct().collect())
    land_by_day(spark, itens, source, list(reversed(days)))
    out = items.stream_items_upsert(spark, source, root, max_files_per_trigger=1)
    assert same(out, staging.stage_items(itens))


def test_volume_and_sales_streams_equal_batch(spark):
    itens = read_table(spark, tables(), "itens_pedido").select(*ITENS_PEDIDO.fieldNames())
    source = new_run_dir(spark, "src_sales")
    land_by_day(spark, itens, source)
    volume = items.stream_item_volume(spark, source, new_run_dir(spark, "stream_volume"), max_files_per_trigger=3)
    want = (itens.groupBy(F.col("_ingestion_date").alias("ingestion_date"), F.col("_ingestion_run_id").alias("run_id"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("item_id").alias("items"),
                 F.count_if(F.col("item_id").isNull()).alias("null_item_ids"),
                 F.count_if((F.col("quantidade") < 0) | (F.col("valor_unitario") < 0)).alias("negative_rows")))
    assert same(volume, want)
    products = staging.stage_products(read_table(spark, tables(), "produtos"))
    custs = staging.stage_customers(read_table(spark, tables(), "clientes"))
    mart = items.stream_daily_sales(spark, source, products, custs, new_run_dir(spark, "stream_sales"),
                                    max_files_per_trigger=2)
    assert same(mart, marts.daily_sales(staging.stage_items(itens), marts.dim_products(products), custs))


def test_sales_stream_stopped_between_items_and_mart_counts_moved_items_once(spark, monkeypatch):
    itens = read_table(spark, tables(), "itens_pedido").select(*ITENS_PEDIDO.fieldNames())
    oldest = itens.agg(F.min("_ingestion_date")).first()[0]
    rows = itens.where((F.col("_ingestion_date") == oldest) & F.col("item_id").isNotNull()).limit(5).collect()
    first = spark.createDataFrame(rows, itens.schema)
    moved = first.withColumn("_ingestion_date", F.date_add("_ingestion_date", 1)) \
        .withColumn("data_item", F.lit("2031-05-06 10:00:00").cast(first.schema["data_item"].dataType))
    products = staging.stage_products(read_table(spark, tables(), "produtos"))
    custs = staging.stage_customers(read_table(spark, tables(), "clientes"))
    source, root = new_run_dir(spark, "src_stopped"), new_run_dir(spark, "stream_stopped")
    land_by_day(spark, first, source)
    items.stream_daily_sales(spark, source, products, custs, root)
    land_by_day(spark, moved, source)
    write = VersionedTable.write

    def stop_at_mart(table, *args, **options):
        if table.root.endswith("/mart"):
            raise RuntimeError("stopped")
        return write(table, *args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "write", stop_at_mart)
        with pytest.raises(StreamingQueryException):
            items.stream_daily_sales(spark, source, products, custs, root)
    mart = items.stream_daily_sales(spark, source, products, custs, root)
    assert {str(r[0])[:10] for r in mart.select("data").distinct().collect()} == {"2031-05-06"}
    assert same(mart, marts.daily_sales(staging.stage_items(first.unionByName(moved)),
                                        marts.dim_products(products), custs))


def test_customer_snapshot_one_day_per_trigger(spark):
    clientes = read_table(spark, tables(), "clientes").select(*CLIENTES.fieldNames())
    source = new_run_dir(spark, "src_customers")
    land_by_day(spark, clientes, source)
    out = customers.stream_customer_snapshot(spark, source, new_run_dir(spark, "stream_customers"),
                                             max_files_per_trigger=1)
    assert same(out.select(*history.HISTORY_COLUMNS), history.customer_history(clientes))


def test_api_landing_replaces_refetched_pages_across_batches(spark):
    api = read_table(spark, tables(), "paginas_api").select(*PAGINAS_API.fieldNames())
    source, root = new_run_dir(spark, "src_api"), new_run_dir(spark, "stream_api")
    api.coalesce(1).write.parquet(source)
    first = pages.stream_api_pages_landing(spark, source, root).count()
    api.coalesce(1).write.mode("append").parquet(source)
    again = pages.stream_api_pages_landing(spark, source, root).count()
    assert first == again > 0


def test_reply_arriving_after_a_later_fetch_of_its_page_changes_nothing(spark):
    cols = "page_id bigint, run_id string, page int, fetched_at timestamp, http_status int, body string"
    source, root = new_run_dir(spark, "src_late_api"), new_run_dir(spark, "stream_late_api")
    found = []
    # made-up replies: page 1 fetched at 6, 8 and 7 o'clock, in this order of arrival
    for page_id, hour in ((1, 6), (2, 8), (3, 7)):
        reply = (page_id, "r", 1, dt.datetime(2026, 3, 9, hour, tzinfo=dt.UTC), 200, f'{{"data": [{{"pedido_id": {hour}}}]}}')
        spark.createDataFrame([reply], cols).coalesce(1).write.mode("append").parquet(source)
        found.append([r.pedido_id for r in pages.stream_api_pages_landing(spark, source, root).collect()])
    assert found == [[6], [8], [8]]


def test_offer_stream_keeps_rejects_apart_without_duplicates(spark):
    from feira.schemas import PAGINAS_CONCORRENTES
    from feira.sources import html_pages

    html = read_table(spark, tables(), "paginas_concorrentes").select(*PAGINAS_CONCORRENTES.fieldNames())
    source, root = new_run_dir(spark, "src_pages"), new_run_dir(spark, "stream_pages")
    html.coalesce(1).write.parquet(source)
    pages.stream_offer_extraction(spark, source, root)
    html.coalesce(1).write.mode("append").parquet(source)
    offers, rejects = pages.stream_offer_extraction(spark, source, root, max_files_per_trigger=1)
    by_rule = html_pages.extract_offers(html)
    want = html_pages.winning_offers(by_rule).select("page_id", "strategy", "ordinal", "produto", "preco")
    assert same(offers.select("page_id", "strategy", "ordinal", "produto", "preco"), want)
    assert sorted(r.page_id for r in rejects.collect()) == \
        sorted(r.page_id for r in html_pages.rejected_pages(by_rule).collect())


def test_volume_counts_null_ids_updated_across_batches(spark):
    day = dt.date(2026, 3, 2)
    cols = ITENS_PEDIDO.simpleString()[len("struct<"):-1].replace(":", " ")
    # made-up item rows: the NULL-id group of one day and run grows over two files
    first = [(None, 1, 1, 1, "2026-03-01 10:00:00", 1, 1.0, day, "run1"), (1, 1, 1, 1, "x", -1, 1.0, day, "run1")]
    second = [(None, 2, 1, 1, "2026-03-01 11:00:00", 1, 1.0, day, "run1"), (2, 1, 1, 1, "x", 1, 1.0, day, "run1")]
    source = new_run_dir(spark, "src_null_ids")
    spark.createDataFrame(first, cols).coalesce(1).write.parquet(source)
    spark.createDataFrame(second, cols).coalesce(1).write.mode("append").parquet(source)
    out = items.stream_item_volume(spark, source, new_run_dir(spark, "stream_null_ids"),
                                   max_files_per_trigger=1).collect()
    assert [(r.rows, r.items, r.null_item_ids, r.negative_rows) for r in out] == [(4, 2, 2, 1)]


def one_day(spark):
    """A folder with 1,000 made-up items that all arrive on one day."""
    source, day = new_run_dir(spark, "src_day"), dt.date(2026, 3, 2)
    spark.createDataFrame([(i, i, 1, 1, "2026-03-01", 1, 2.5, day, "run") for i in range(1000)], ITENS_PEDIDO) \
        .write.parquet(source)
    return source


def test_a_large_day_of_items_is_stored_by_several_tasks(spark):
    root = new_run_dir(spark, "stream_day")
    assert items.stream_items_upsert(spark, one_day(spark), root).count() == 1000
    assert len(items.NewestItems(spark, f"{root}/newest").table.read().inputFiles()) > 4


def test_a_large_day_of_counts_is_stored_by_several_tasks(spark):
    root = new_run_dir(spark, "volume_day")
    assert [r["items"] for r in items.stream_item_volume(spark, one_day(spark), root).collect()] == [1000]
    counts = UpsertTable(spark, f"{root}/counts", items.VOLUME_SCHEMA, ["item_id"], "_ingestion_date")
    assert len(counts.read().inputFiles()) > 4


def test_load_volume_keeps_no_counts_in_stream_state(spark):
    root = new_run_dir(spark, "volume_state")
    items.stream_item_volume(spark, one_day(spark), root)
    assert path_exists(spark, f"{root}/checkpoint/commits") and not path_exists(spark, f"{root}/checkpoint/state")


def test_an_item_sent_twice_on_a_day_counts_once_in_the_load_volume(spark):
    source = one_day(spark)
    spark.read.parquet(source).limit(10).coalesce(1).write.mode("append").parquet(source)
    out = items.stream_item_volume(spark, source, new_run_dir(spark, "volume_twice"), max_files_per_trigger=5)
    assert [(r["rows"], r["items"]) for r in out.collect()] == [(1010, 1000)]


def test_batches_are_planned_by_the_sizes_found_on_the_way(spark):
    found = []
    stream = core.stream_source(spark, one_day(spark), ITENS_PEDIDO)
    core.run_to_completion(stream, lambda batch, _: found.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled")),
                           new_run_dir(spark, "planned"))
    assert found == ["true"]
