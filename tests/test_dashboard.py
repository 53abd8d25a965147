"""Dashboard figures, price medians and lost API orders on rows worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from feira.plans import analytics, dashboard
from feira.sources import api_pages

ITEMS = "item_id bigint, produto_id bigint, data_item timestamp, quantidade bigint, valor_unitario decimal(38,9)"


def test_change_in_revenue_is_split_by_cause(spark):
    def sale(product, month, units, price):
        return (0, product, dt.datetime(2026, month, 5, tzinfo=dt.UTC), units, Decimal(price))

    items = spark.createDataFrame([
        sale(1, 1, 10, 2), sale(1, 2, 12, 3),        # more units, and dearer
        sale(2, 1, 1, 50), sale(3, 2, 2, 7),         # one product gone, one new
        sale(1, 4, 1, 3), (0, 1, None, 1, Decimal(1)),
        (0, None, dt.datetime(2025, 1, 1, tzinfo=dt.UTC), 1, Decimal(1))], ITEMS)
    products = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a")], "produto_id bigint, categoria string")
    found = {r.month.month: tuple(r)[2:] for r in dashboard.revenue_change_drivers(items, products).collect()}
    assert found == {2: (50, 70, 4, 12, -36), 3: (0, 50, 0, 0, -50), 4: (3, 0, 0, 0, 3)}


def test_days_without_sales_are_filled_in(spark):
    day = dt.date(2026, 3, 1)
    sales = spark.createDataFrame([(day, Decimal(10)), (day + dt.timedelta(13), Decimal(30)), (None, Decimal(5))],
                                  "data date, receita_total decimal(38,2)")
    orders = spark.createDataFrame([(day + dt.timedelta(1), "pago", 3), (day + dt.timedelta(1), "cancelado", 1)],
                                   "data date, status string, total_pedidos bigint")
    gaps = spark.createDataFrame([(day, 4.0), (day, None), (day, 8.0)], "ingestion_date date, gap_percentual double")
    found = dashboard.dashboard_feed(sales, orders, gaps).orderBy("data").collect()
    assert [r.data for r in found] == [day + dt.timedelta(n) for n in range(14)]
    assert [r.receita_7d for r in found] == [None] * 6 + [10] + [0] * 6 + [30]
    assert found[13].variacao_7d == pytest.approx(200) and found[12].variacao_7d is None
    assert (found[1].pedidos, found[1].perdidos_share, found[0].perdidos_share, found[0].gap_precos) == (4, 0.25, None, 6)


def test_medians_of_even_odd_and_repeated_values(spark):
    rows = [("a", v) for v in (1.0, 9.0, 2.0, 4.0)] + [("b", 5.0)] * 3 + [("b", 1.0)] + [(None, 7.0)]
    found = analytics.exact_medians(spark.createDataFrame(rows, "g string, v double"), "g", "v")
    assert {r.g: r.mediana for r in found.collect()} == {"a": 3, "b": 5, None: 7}


def test_orders_missing_between_two_days_are_lost(spark):
    def reply(key, run, day, orders, status=200):
        body = json.dumps({"data": [{"pedido_id": o} for o in orders]})
        return (key, run, 1, dt.datetime(2026, 3, day, 1, tzinfo=dt.UTC), status, body)

    pages = spark.createDataFrame(
        [reply(1, "a", 1, [1, 2, "3"]), reply(2, "b", 2, [2]), reply(3, "c", 4, [9], status=500), reply(4, "d", 5, [1, 2, "3", 4])],
        "page_id bigint, run_id string, page bigint, fetched_at timestamp, http_status bigint, body string")
    day = [None] + [dt.date(2026, 3, d) for d in range(1, 6)]
    assert sorted(map(tuple, api_pages.lost_orders(pages).collect())) == [
        (day[2], 1, day[1], day[5]), (day[4], 1, day[1], day[5]), (day[4], 2, day[2], day[5])]
