"""Failed data tests hold back what is built from a model, and its tables stay as they were."""

import datetime as dt

from feira.plans import daily_run
from feira.schemas import RAW_SCHEMAS
from feira.session import new_run_dir
from feira.sources import sinks
from feira.sources.versions import VersionedTable

DAY = dt.date(2026, 3, 2)


def raw(spark, price="10.00", quantity=1, name="Ana"):
    """Made-up raw tables of one customer, product, item, order and offer."""
    rows = {"clientes": (1, name, "1", "a@x.example", "Recife", "PE", "2024-01-02", "varejo"),
            "produtos": (1, "Bola", "Lazer", price, "1"),
            "itens_pedido": (1, 1, 1, 1, "2026-03-01", quantity, 9.5),
            "pedidos": (1, 1, 1, 2, "5.00", "outro", "2026-03-01", "2026-03-01"),
            "precos_concorrentes": ("Bola", "Loja", "Lazer", 8.0, None)}
    return {t: spark.createDataFrame([(*row, DAY, "run")], RAW_SCHEMAS[t]) for t, row in rows.items()}


def test_failed_tests_hold_back_all_descendants_and_keep_their_tables(spark):
    root = new_run_dir(spark, "t_publish")

    def publish(version, **changes):
        return daily_run.publish_tested(daily_run.daily_models(spark, raw(spark, **changes), root, version))

    first = publish("1")
    assert not first.blocked_by and set(daily_run.PUBLIC_MODELS) <= set(first.tables)
    assert len(first.report) == 23 and {r.check for r in first.report if not r.passed} == \
        {"accepted_values_stg_pedidos_status"}  # a warning, which holds nothing back

    second = publish("2", price="consultar", quantity=-1, name="Bia")
    unpriced, negative = "not_null_stg_produtos_preco_tabela", "assert_itens_pedido_sem_valores_negativos"
    assert second.blocked_by == {"dim_produtos": [unpriced], "fct_vendas_diarias": [negative, unpriced],
                                 "mart_gap_precos_categoria": [unpriced]}
    assert not any("dim_produtos" in r.check for r in second.report)
    stored = {name: VersionedTable(spark, f"{root}/{name}") for name in daily_run.PUBLIC_MODELS}
    assert {name: table.latest() for name, table in stored.items()} == {
        name: "1" if name in second.blocked_by else "2" for name in daily_run.PUBLIC_MODELS}
    assert stored["dim_produtos"].read().first().preco_tabela == 10
    assert stored["dim_clientes"].read().first().nome == "Bia"


def test_publishing_replaces_the_table(spark):
    for value in (1, 2):
        out = sinks.publish(spark.createDataFrame([(value,)], "x int"), "t_replaced")
        stored = VersionedTable(spark, f"{sinks.published_root(spark)}/t_replaced")
        assert [r.x for r in out.collect()] == [r.x for r in stored.read().collect()] == [value]
