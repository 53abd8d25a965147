"""The whole daily run and the data-test report.

``daily_run`` lands the day's sources into a lake folder, checks the raw loads, stages,
merges items incrementally, snapshots customers, builds dimensions and marts, evaluates the
data tests and publishes.  Staged tables and history persist under the lake between runs, so
the next day's run merges only what is new; rerunning a day changes nothing.

``quality_report`` evaluates the data tests of the staged tables and marts.  Row-level tests
of one table are fused into one aggregation over that table; every model is materialized once
so the tests read a written table instead of recomputing its plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.operators import checks
from feira.operators.checks import RowCheck
from feira.plans import history, incremental, loads, marts, quality, staging
from feira.schemas import DAILY_TABLES, RAW_SCHEMAS
from feira.session import new_run_dir, use_utc
from feira.sources import sinks
from feira.sources.raw import read_table, table_exists

ACCEPTED_STATUS = quality.ACCEPTED_STATUS
#: Data tests that are not named after the model they read.
SINGULAR_TESTS = {"assert_itens_pedido_sem_valores_negativos": "stg_itens_pedido",
                  "assert_clientes_unicos_por_cpf": "stg_clientes"}
REPORT = "check string, severity string, passed boolean, observed bigint"
#: Models that other teams read; staged tables only feed them.
PUBLIC_MODELS = ("clientes_scd", "dim_clientes", "dim_produtos", "fct_vendas_diarias",
                 "mart_pedidos_status_diario", "mart_gap_precos_categoria")


def _persist(spark: SparkSession, df: DataFrame, root: str, name: str, version: str) -> DataFrame:
    """Publish a model as a new version of its table, also registered as a view."""
    return sinks.materialize(spark, df, name, f"{root}/{name}", version)


class Model(NamedTuple):
    """A table of the daily run: the models it reads, and how it is built and stored from them."""

    parents: tuple[str, ...]
    store: Callable[[dict[str, DataFrame]], DataFrame]


def daily_models(spark: SparkSession, raw: dict[str, DataFrame], root: str, version: str,
                 state_root: str | None = None) -> dict[str, Model]:
    """All staged tables, dimensions and marts, each after the ones it reads.

    Every model is written once, as a new version of its table under ``root``, and read back.  With
    ``state_root``, the staged items and the customer history there only grow by the days they lack.
    """
    def plan(name: str, parents: tuple[str, ...], build: Callable[..., DataFrame]) -> Model:
        return Model(parents, lambda built: _persist(
            spark, build(*[built[p] for p in parents]), root, name, version))

    def staged(name: str, source: str, build: Callable[[DataFrame], DataFrame]) -> Model:
        return plan(name, (), lambda: build(raw[source]))

    models = {
        "stg_clientes": staged("stg_clientes", "clientes", staging.stage_customers),
        "stg_produtos": staged("stg_produtos", "produtos", staging.stage_products),
        "stg_pedidos": staged("stg_pedidos", "pedidos", staging.stage_orders),
        "stg_precos_concorrentes": staged("stg_precos_concorrentes", "precos_concorrentes",
                                          staging.stage_competitor_prices),
        "stg_itens_pedido": staged("stg_itens_pedido", "itens_pedido", staging.stage_items),
        "clientes_scd": plan("clientes_scd", ("stg_clientes",), lambda _: history.customer_history(raw["clientes"])),
        "dim_clientes": plan("dim_clientes", ("clientes_scd",), history.dim_customers),
        "dim_produtos": plan("dim_produtos", ("stg_produtos",), marts.dim_products),
        "fct_vendas_diarias": plan("fct_vendas_diarias", ("stg_itens_pedido", "dim_produtos", "dim_clientes"),
                                   marts.daily_sales),
        "mart_pedidos_status_diario": plan("mart_pedidos_status_diario", ("stg_pedidos",), marts.daily_order_status),
        "mart_gap_precos_categoria": plan("mart_gap_precos_categoria", ("dim_produtos", "stg_precos_concorrentes"),
                                          marts.category_price_gap),
    }
    if state_root:
        models["stg_itens_pedido"] = Model((), lambda _: incremental.merge_new_days(
            spark, raw["itens_pedido"], f"{state_root}/staged_items", backfill=True))
        models["clientes_scd"] = Model(("stg_clientes",), lambda _: history.snapshot_customers_incremental(
            spark, raw["clientes"], f"{state_root}/clientes_scd", backfill=True))
    return models


class Published(NamedTuple):
    """What a run stored, the rows of its test report, and the failed tests behind each held-back model."""

    tables: dict[str, DataFrame]
    report: list
    blocked_by: dict[str, list[str]]


def tested_model(check: str, models: Iterable[str]) -> str:
    """The model a data test belongs to."""
    return SINGULAR_TESTS.get(check) or next(m for m in models if f"_{m}_" in check)


def publish_tested(models: dict[str, Model]) -> Published:
    """Stores every model whose ancestors pass their error-level tests.

    Models are stored as soon as all they read is decided, and tested before anything reads them.  A
    failed test holds back all descendants: they are neither built nor tested, and their tables stay
    as the last run left them.
    """
    tables, report, blocked_by, failed = {}, [], {}, {}
    waiting = dict(models)
    while waiting:
        ready = [name for name, model in waiting.items() if not waiting.keys() & set(model.parents)]
        for name in ready:
            parents = waiting.pop(name).parents
            blocked_by[name] = sorted({test for p in parents for test in blocked_by[p] + failed.get(p, [])})
            if not blocked_by[name]:
                tables[name] = models[name].store(tables)
        fresh = {name: tables[name] for name in ready if name in tables}
        for row in quality_report(fresh).collect() if fresh else []:  # a few rows for each model
            report.append(row)
            if row["severity"] == "error" and not row["passed"]:
                failed.setdefault(tested_model(row["check"], models), []).append(row["check"])
    return Published(tables, report, {name: tests for name, tests in blocked_by.items() if tests})


def _row_checks(model: str, df: DataFrame | None, items: list[tuple[str, str, str, F.Column]]):
    if df is None:
        return None
    return checks.check_counts(df, [RowCheck(f"{test}_{model}_{col}" if col else test, sev, cond)
                                    for test, col, sev, cond in items])


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """One row per data test of the models present: check, severity, passed, observed."""
    spark = next(iter(models.values())).sparkSession
    frames = [spark.createDataFrame([], "check string, severity string, observed bigint")]

    def unique(model, col):
        if model in models:
            frames.append(checks.count_as_check(checks.unique_violations(models[model], col),
                                                f"unique_{model}_{col}", "error"))

    def null(col):
        return ("not_null", col, "error", F.col(col).isNull())

    for model, key in [("stg_clientes", "cliente_id"), ("dim_clientes", "cliente_id"),
                       ("stg_produtos", "produto_id"), ("dim_produtos", "produto_id"),
                       ("stg_pedidos", "pedido_id"), ("stg_itens_pedido", "item_id")]:
        unique(model, key)
    frames.append(_row_checks("stg_clientes", models.get("stg_clientes"), [null("cliente_id")]))
    frames.append(_row_checks("dim_clientes", models.get("dim_clientes"), [null("cliente_id")]))
    frames.append(_row_checks("stg_produtos", models.get("stg_produtos"), [null("produto_id"), null("preco_tabela")]))
    frames.append(_row_checks("dim_produtos", models.get("dim_produtos"), [null("produto_id")]))
    status = F.col("status")
    frames.append(_row_checks("stg_pedidos", models.get("stg_pedidos"), [
        null("pedido_id"),
        ("accepted_values", "status", "warn", status.isNotNull() & ~status.isin(*ACCEPTED_STATUS))]))
    negative = (F.coalesce(F.col("quantidade") < 0, F.lit(False))
                | F.coalesce(F.col("valor_unitario") < 0, F.lit(False)))
    frames.append(_row_checks("stg_itens_pedido", models.get("stg_itens_pedido"), [
        null("item_id"), ("assert_itens_pedido_sem_valores_negativos", None, "error", negative)]))
    frames.append(_row_checks("stg_precos_concorrentes", models.get("stg_precos_concorrentes"), [null("preco")]))
    frames.append(_row_checks("fct_vendas_diarias", models.get("fct_vendas_diarias"), [null("data"), null("receita_total")]))
    frames.append(_row_checks("mart_pedidos_status_diario", models.get("mart_pedidos_status_diario"), [null("data")]))
    frames.append(_row_checks("mart_gap_precos_categoria", models.get("mart_gap_precos_categoria"), [null("categoria")]))
    if {"stg_itens_pedido", "stg_produtos", "stg_clientes"} <= set(models):
        items = models["stg_itens_pedido"]
        for col, parent in [("produto_id", "stg_produtos"), ("cliente_id", "stg_clientes")]:
            frames.append(checks.count_as_check(checks.relationship_violations(items, col, models[parent]),
                                                f"relationships_stg_itens_pedido_{col}", "warn"))
    if "stg_clientes" in models:
        frames.append(checks.count_as_check(
            checks.shared_identifier_violations(models["stg_clientes"], "cpf", "cliente_id"),
            "assert_clientes_unicos_por_cpf", "warn"))
    report = reduce(lambda a, b: a.unionByName(b), [f for f in frames if f is not None])
    return report.select("check", "severity", (F.col("observed") == 0).alias("passed"), "observed")


def land_sources(spark: SparkSession, tables_dir: str, lake: str, run_id: str) -> dict:
    """Land the given raw tables and the day's fetched pages into the lake, by ingestion day."""
    reports = {}
    for name in DAILY_TABLES:
        if table_exists(spark, tables_dir, name):
            reports[name] = sinks.load_day(read_table(spark, tables_dir, name), f"{lake}/raw/{name}")
    if table_exists(spark, tables_dir, "paginas_api"):
        pages = read_table(spark, tables_dir, "paginas_api")
        rows = loads.land_api_orders(spark, pages, f"{lake}/landing", f"{lake}/raw/pedidos")[0]
        reports["paginas_api"] = {"rows": rows.count()}
    if table_exists(spark, tables_dir, "paginas_concorrentes"):
        html = read_table(spark, tables_dir, "paginas_concorrentes")
        sinks.archive_pages(html, f"{lake}/archive/paginas_concorrentes")
        loads.land_competitor_offers(spark, html, f"{lake}/raw/precos_concorrentes",
                                     f"{lake}/quarantine/paginas_concorrentes", run_id)
        reports["paginas_concorrentes"] = {"archived": True}
    return reports


def lake_tables(spark: SparkSession, lake: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {name: spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{lake}/raw/{name}")
            .select(*RAW_SCHEMAS[name].fieldNames()) for name in DAILY_TABLES}


def daily_run(spark: SparkSession, tables_dir: str, lake: str, run_id: str | None = None) -> DataFrame:
    """Run the whole day; returns one row per table with its row count and publish state.

    Raw checks only report.  A failed error-level test of a model holds back everything built from
    it that day; the report says why.
    """
    run_id = run_id or sinks.new_run_id()
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{run_id}"
    land_sources(spark, tables_dir, lake, run_id)
    raw = lake_tables(spark, lake)
    raw_checks = quality.raw_load_checks(reduce(lambda a, b: a.unionByName(b), [
        raw[t].groupBy(F.col("_ingestion_date").alias("ingestion_date")).agg(
            F.count(F.lit(1)).alias("n"),
            (F.count_if(F.col("cliente_id").isNull()) if t == "pedidos" else F.lit(0).cast("bigint")).alias("null_cliente"),
            (F.count_if(F.col("produto_id").isNull()) if t == "pedidos" else F.lit(0).cast("bigint")).alias("null_produto"))
        .select(F.lit(t).alias("table_name"), "*") for t in DAILY_TABLES]))
    _persist(spark, raw_checks, f"{lake}/reports", "raw_load_checks", version)
    run = publish_tested(daily_models(spark, raw, f"{lake}/models", version, state_root=lake))
    _persist(spark, spark.createDataFrame(run.report, REPORT), f"{lake}/reports", "quality_report", version)
    rows = [(name, df.count(), True) for name, df in run.tables.items()]
    rows += [(name, 0, False) for name in sorted(run.blocked_by)]
    return spark.createDataFrame(rows, "table_name string, rows bigint, published boolean")


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tests every model, whether or not the ones before it pass, and stores the report."""
    raw = {t: read_table(spark, tables_dir, t) for t in DAILY_TABLES}
    tables: dict[str, DataFrame] = {}
    plans = daily_models(spark, raw, new_run_dir(spark, "quality_report"), "report")
    for name, model in plans.items():
        tables[name] = model.store(tables)
    return sinks.publish(quality_report(tables), "quality_report")


def publish_tested_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which models are published, and the failed tests that hold the others back."""
    raw = {t: read_table(spark, tables_dir, t) for t in DAILY_TABLES}
    run = publish_tested(daily_models(spark, raw, sinks.published_root(spark), sinks.new_version_name()))
    rows = [(name, "held_back" if name in run.blocked_by else "published", run.blocked_by.get(name, []))
            for name in PUBLIC_MODELS]
    return spark.createDataFrame(rows, "model string, state string, blocked_by array<string>")


def daily_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_run(spark, tables_dir, new_run_dir(spark, "lake"))
