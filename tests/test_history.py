"""Type-2 history scenarios and the equality of incremental and replayed history."""

import datetime as dt
import os

from pyspark.sql import functions as F

from feira.plans import history
from feira.session import new_run_dir
from feira.sources.raw import read_table

COLS = ("cliente_id bigint, nome string, cpf string, email string, cidade string, estado string, "
        "data_cadastro string, segmento string, _ingestion_date date, _ingestion_run_id string")
D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def customer(k, day, cidade="Natal", cpf="111", nome="Ana"):
    # made-up customer rows for the scenario
    return (k, nome, cpf, f"c{k}@x.test", cidade, "rn", "2020-01-01", "varejo", day, f"run{day.day:08d}")


def run_days(spark, rows):
    raw = spark.createDataFrame(rows, COLS)
    incremental = history.snapshot_customers_incremental(spark, raw, new_run_dir(spark, "t_hist"))
    replayed = history.customer_history(raw)
    assert sorted(incremental.collect(), key=str) == sorted(replayed.select(*incremental.columns).collect(), key=str)
    return sorted(incremental.collect(), key=lambda r: (r.cliente_id, r.valid_from))


def test_same_values_change_nothing(spark):
    out = run_days(spark, [customer(1, D1), customer(1, D2)])
    assert len(out) == 1 and out[0].valid_to is None


def test_null_city_set_closes_and_opens_at_as_of(spark):
    out = run_days(spark, [customer(1, D1, cidade=None), customer(1, D2, cidade="Natal")])
    assert len(out) == 2
    as_of = dt.datetime(2026, 3, 3)
    assert out[0].cidade is None and out[0].valid_to.replace(tzinfo=None) == as_of
    assert out[1].cidade == "Natal" and out[1].valid_from.replace(tzinfo=None) == as_of
    assert out[1].valid_to is None and out[0].version_id != out[1].version_id


def test_only_cpf_change_keeps_old_version(spark):
    out = run_days(spark, [customer(1, D1, cpf="111"), customer(1, D2, cpf="222")])
    assert len(out) == 1 and out[0].cpf == "111"


def test_absent_key_stays_open(spark):
    out = run_days(spark, [customer(1, D1), customer(2, D1), customer(2, D2, nome="Bia")])
    assert [(r.cliente_id, r.valid_to is None) for r in out] == [(1, True), (2, False), (2, True)]


def test_rerun_of_a_day_changes_nothing(spark):
    raw = spark.createDataFrame([customer(1, D1), customer(1, D2, nome="Bia")], COLS)
    root = new_run_dir(spark, "t_hist_rerun")
    first = sorted(history.snapshot_customers_incremental(spark, raw, root).collect(), key=str)
    again = sorted(history.snapshot_customers_incremental(spark, raw, root, days=[D2]).collect(), key=str)
    assert first == again


def test_real_tables_one_open_version_per_key(spark):
    raw = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "clientes")
    hist = history.customer_history(raw)
    opened = hist.where(F.col("valid_to").isNull()).groupBy("cliente_id").count()
    assert opened.where("count > 1").count() == 0
    assert opened.count() == raw.where("cliente_id is not null").select("cliente_id").distinct().count()
    dim = history.dim_customers(hist)
    assert dim.count() == opened.count()


def test_product_price_history(spark):
    cols = "produto_id bigint, nome_produto string, categoria string, preco_tabela string, ativo string, _ingestion_date date, _ingestion_run_id string"
    rows = [(1, "A", "c", "10,00", "1", D1, "r1"), (1, "A", "c", "R$ 10.00", "s", D2, "r2"),
            (2, "B", "c", "5", "1", D1, "r1"), (2, "B", "c", "6", "1", D2, "r2")]
    out = sorted(history.product_price_history(spark.createDataFrame(rows, cols)).collect())
    assert [(r.produto_id, str(r.preco_tabela), r.valid_from, r.valid_to) for r in out] == [
        (1, "10.000000000", D1, None), (2, "5.000000000", D1, D2), (2, "6.000000000", D2, None)]


def test_backfilled_history_then_daily_steps(spark):
    raw = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "clientes")
    days = sorted(r[0] for r in raw.select("_ingestion_date").distinct().collect())
    root = new_run_dir(spark, "t_hist_backfill")
    history.snapshot_customers_incremental(spark, raw.where(F.col("_ingestion_date") <= days[-3]), root,
                                           backfill=True)
    out = history.snapshot_customers_incremental(spark, raw, root, backfill=True).collect()
    want = history.customer_history(raw).collect()
    assert sorted(out, key=str) == sorted(want, key=str)
