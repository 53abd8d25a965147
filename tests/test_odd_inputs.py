"""Single odd values, empty reloads and split days must not stop a job or lose rows."""

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from feira.functions.money import line_amount, to_decimal9
from feira.plans.history import empty_customer_history, replay_customers
from feira.plans.ml import fit_and_forecast, offer_features
from feira.schemas import CLIENTES
from feira.sources import sinks
from feira.sources.api_pages import decode_body
from feira.sources.html_pages import parse_html
from feira.sources.versions import VersionedTable


def test_amounts_of_large_prices(spark):
    rows = spark.createDataFrame([(3, "1234567890.123456789"), (2, "1" + "0" * 18), (7, "0.00499996"),
                                  (None, "1"), (2, "-1.5")], "q bigint, p string")
    found = rows.select(line_amount("q", F.col("p").cast("decimal(38,9)")).alias("a"))
    assert found.schema["a"].dataType.simpleString() == "decimal(38,9)"
    assert [r.a for r in found.collect()] == [
        Decimal("3703703670.370370367"), Decimal(2 * 10**18), Decimal("0.034999720"), None, Decimal(-3)]
    huge = spark.range(1).select(to_decimal9(F.lit(1e30)).alias("a"),
                                 line_amount(F.lit(10), F.lit(1e30)).alias("b")).first()
    assert huge.a is None and huge.b is None


def test_broken_reply_bodies_are_read_or_skipped():
    # Made-up bodies: half of a surrogate pair, and nesting deeper than any parser follows.
    order = decode_body('{"data": [{"status": "pago \\ud83d"}]}')["orders"][0]
    assert order["status"]["text"] == "pago \ufffd"
    assert decode_body("[" * 200_000)["is_data_page"] is False


def test_text_nodes_are_not_split():
    assert parse_html("<b>Casa <3 Jardim</b>").text("") == "Casa <3 Jardim"
    assert parse_html("<b>a <!-- x --> b</b>").text("|") == "a|b"


def test_empty_reload_empties_its_day(spark, tmp_path):
    root, columns = str(tmp_path / "t"), "id bigint, _ingestion_date date"
    one, two = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    sinks.load_day(spark.createDataFrame([(1, one), (2, two)], columns), root)
    sinks.load_day(spark.createDataFrame([], columns), root, day=two)
    assert [r.id for r in spark.read.schema(columns).parquet(root).collect()] == [1]


def test_last_published_version_is_read(spark, tmp_path):
    for i in range(4):
        sinks.materialize(spark, spark.range(i, i + 1), "t_versions", str(tmp_path))
    assert VersionedTable(spark, str(tmp_path)).read().first().id == 3


def test_customer_day_that_arrives_in_parts(spark, tmp_path):
    day = dt.date(2026, 3, 2)
    rows = spark.createDataFrame([(i, f"n{i}", None, None, None, None, None, None, day, "r") for i in (1, 2)],
                                 CLIENTES)
    for landed in (rows.where("cliente_id = 1"), rows):
        replay_customers(spark, landed, str(tmp_path), day)
    history = VersionedTable(spark, str(tmp_path)).read()
    assert history.columns == empty_customer_history(spark).columns
    assert sorted(r.cliente_id for r in history.collect()) == [1, 2]


def test_models_use_all_their_input(spark):
    days = pd.date_range("2024-01-01", periods=700)
    series = pd.DataFrame({"categoria": "c", "data": days.date, "unidades": [5.0] * 350 + [-1.0] * 350})
    found = fit_and_forecast(series, 7, None, days[-1].date())
    assert (found.dias_historico == 700).all()
    tokens = offer_features(spark.createDataFrame([("TV 55 X", "a")], "produto string, loja string"))
    assert tokens.first().tokens == ["tv", "55", "x", "loja=a"]
