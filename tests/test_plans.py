"""Physical plan properties: pruning, pushdown, no Python in SQL marts, top-k before shuffle."""

import os

from feira.plans import analytics, marts
from feira.sources.raw import read_raw_day, read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_marts_run_without_python(spark):
    for job in (marts.daily_sales_job, marts.daily_order_status_job, marts.category_price_gap_job,
                analytics.monthly_category_sales_job):
        plan = plan_of(job(spark, tables()))
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan


def test_day_filter_reaches_the_scan(spark):
    plan = plan_of(read_raw_day(read_table(spark, tables(), "itens_pedido"), "2026-03-09"))
    assert "PushedFilters: [IsNotNull(_ingestion_date), EqualTo(_ingestion_date,2026-03-09)]" in plan


def test_projection_is_pruned(spark):
    df = read_table(spark, tables(), "precos_concorrentes")
    plan = plan_of(analytics.stock_availability(df))
    assert "ReadSchema: struct<categoria:string,estoque_status:string,_ingestion_date:date>" in plan


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = plan_of(analytics.top_products_by_category_job(spark, tables()))
    assert "WindowGroupLimit" in plan and "Partial" in plan
