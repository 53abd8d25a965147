"""Scalar parsing rules, pinned value by value (made-up inputs)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feira.functions import (
    classify_stock, clean_text, extract_price, line_amount, parse_flag, parse_locale_amount, parse_utc_date,
    parse_utc_timestamp, strip_amount,
)


def evaluate(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


D = Decimal
PRICE_VECTORS = [
    # text, strip_amount, parse_locale_amount, extract_price
    ("765.78", D("765.78"), D("765.78"), 765.78),
    ("R$ 533.46", D("533.46"), D("533.46"), 533.46),
    ("462.99 BRL", D("462.99"), D("462.99"), 462.99),
    ("1.234,56", D("1.23456"), D("1234.56"), 1234.56),
    ("1,234.56", D("1234.56"), D("1234.56"), 1.23456),
    ("1234.56", D("1234.56"), D("1234.56"), 234.56),
    ("12,50", D("1250"), D("12.50"), 12.5),
    ("12,50 BRL", D("1250"), D("1250"), 12.5),
    ("12,5", D("125"), D("125"), None),
    ("1.234", D("1.234"), D("1.234"), 1.23),
    ("R$ 99", D("99"), D("99"), None),
    ("-5.00", D("5"), D("5"), 5.0),
    ("1,234,56", D("123456"), None, None),
    ("n/a", None, None, None),
    (None, None, None, None),
]


@pytest.mark.parametrize("column, fn", [(1, strip_amount), (2, parse_locale_amount), (3, extract_price)])
def test_price_rules(spark, column, fn):
    got = evaluate(spark, [v[0] for v in PRICE_VECTORS], fn)
    want = [v[column] for v in PRICE_VECTORS]
    for text, g, w in zip([v[0] for v in PRICE_VECTORS], got, want):
        if w is None:
            assert g is None, text
        else:
            assert g == w, (text, g, w)


def test_flags(spark):
    values = [" S ", "TRUE", "sim", "1", "N", "NÃO", "nao", "0", "false", "yes", "", None, "\tS "]
    want = [True, True, True, True, False, False, False, False, False, None, None, None, True]
    assert evaluate(spark, values, parse_flag) == want


def test_stock_keywords(spark):
    values = ["Indisponível", "ESGOTADO", "sem estoque", "Disponível", "não disponível",
              "Em estoque", "sob encomenda", None]
    want = ["indisponivel", "indisponivel", "indisponivel", "em_estoque", "em_estoque",
            "em_estoque", None, None]
    assert evaluate(spark, values, classify_stock) == want


def test_clean_text_strips_unicode_space(spark):
    values = ["  Ana ", "\tRua ", "　", "", None, "a  b"]
    assert evaluate(spark, values, clean_text) == ["Ana", "Rua", None, None, None, "a  b"]
    assert evaluate(spark, [" X@Y.COM\t"], lambda c: clean_text(c, "lower")) == ["x@y.com"]
    assert evaluate(spark, [" sp "], lambda c: clean_text(c, "upper")) == ["SP"]


def test_timestamps(spark):
    values = ["2024-01-02 03:04:05", "2024-01-02T03:04:05", " 2024-01-02 03:04:05.123456 ",
              "2024-01-02", "02/01/2024 03:04", "0000-00-00 00:00:00", "2026-02-30 10:00:00",
              "ontem", "", None, "2024-01-02 03:04", "2024-01-02  03:04:05",
              "2024-01-02 03:04:05.1234567", "2024-01-02 24:00:00"]
    got = evaluate(spark, values, parse_utc_timestamp)
    utc = dt.timezone.utc
    want = [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5),
            dt.datetime(2024, 1, 2, 3, 4, 5, 123456), dt.datetime(2024, 1, 2), None, None, None,
            None, None, None, None, None, dt.datetime(2024, 1, 2, 3, 4, 5, 123456), None]
    assert [g.replace(tzinfo=None) if g else None for g in got] == want
    day = evaluate(spark, ["2024-01-02 23:59:59"], lambda c: F.to_date(parse_utc_timestamp(c)))
    assert day == [dt.date(2024, 1, 2)]
    assert utc


def test_dates(spark):
    values = ["2021-02-24", " 2021-02-24 ", "24/02/2021", "2021-02-30", "2021-02-24 10:00:00",
              "2021", None]
    want = [dt.date(2021, 2, 24), dt.date(2021, 2, 24), None, None, None, None, None]
    assert evaluate(spark, values, parse_utc_date) == want


def test_line_amounts_of_very_large_prices_are_exact(spark):
    rows = [(3, "20000000000000000000.125"), (-2, "0.000000001"), (2, "9" * 28), (10 ** 18, "1234567890.5"), (None, "1")]
    df = spark.createDataFrame([(q, Decimal(p)) for q, p in rows], "q bigint, p decimal(38,9)")
    found = [r.v for r in df.select(line_amount("q", "p").alias("v")).collect()]
    assert found == [Decimal("60000000000000000000.375"), Decimal("-0.000000002"), None,
                     Decimal("1234567890500000000000000000"), None]
