"""Load checks, fused row checks and the data-test report."""

import datetime as dt
import os

from pyspark.sql import functions as F

from feira.operators import checks
from feira.plans import daily_run, quality

D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
COUNTS = "table_name string, ingestion_date date, n bigint, null_cliente bigint, null_produto bigint"


def test_order_null_rate_rule(spark):
    counts = spark.createDataFrame([("pedidos", D1, 10, 6, 0), ("clientes", D2, 3, 0, 0)], COUNTS)
    out = {(r.ingestion_date, r.check): r for r in quality.raw_load_checks(counts).collect()}
    assert out[(D1, "pedidos_null_rate")].observed == 0.30 and out[(D1, "pedidos_null_rate")].passed
    assert out[(D2, "pedidos_null_rate")].observed == 1.0 and not out[(D2, "pedidos_null_rate")].passed
    assert not out[(D1, "clientes_row_count")].passed and out[(D2, "clientes_row_count")].passed
    assert out[(D1, "itens_pedido_volume")].severity == "error"
    assert len(out) == 10


def test_item_volume_threshold(spark):
    counts = spark.createDataFrame([("itens_pedido", D1, 4_995_000, 0, 0),
                                    ("itens_pedido", D2, 4_994_999, 0, 0)], COUNTS)
    out = {r.ingestion_date: r.passed for r in quality.raw_load_checks(counts).collect()
           if r.check == "itens_pedido_volume"}
    assert out == {D1: True, D2: False}


def test_fused_row_checks_make_one_aggregation(spark):
    df = spark.createDataFrame([(1, None), (None, -1), (3, 5)], "a bigint, b bigint")
    report = checks.check_counts(df, [checks.RowCheck("nn_a", "error", F.col("a").isNull()),
                                      checks.RowCheck("neg_b", "warn", F.col("b") < 0)])
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") == 1
    assert {r.check: r.observed for r in report.collect()} == {"nn_a": 1, "neg_b": 1}


def test_quality_report_names_and_counts(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    report = {r.check: r for r in daily_run.quality_report_job(spark, tables).collect()}
    assert len(report) == 23
    assert report["not_null_stg_produtos_preco_tabela"].severity == "error"
    assert report["accepted_values_stg_pedidos_status"].severity == "warn"
    assert report["assert_itens_pedido_sem_valores_negativos"].observed == \
        quality.check_negative_items_job(spark, tables).count()
    assert report["assert_clientes_unicos_por_cpf"].observed == quality.check_shared_cpf_job(spark, tables).count()
    orphans = quality.check_orphan_items_job(spark, tables)
    assert report["relationships_stg_itens_pedido_produto_id"].observed == orphans.where("relation = 'produto'").count()
    for r in report.values():
        assert r.passed == (r.observed == 0)
