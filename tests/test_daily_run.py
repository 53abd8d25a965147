"""The whole daily run: publish rule and a rerun that changes nothing."""

import os

from feira.plans import daily_run, staging
from feira.plans.incremental import StagedItems
from feira.session import new_run_dir
from feira.sources.raw import read_table
from feira.sources.versions import VersionedTable


def test_two_runs_give_equal_contents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lake = new_run_dir(spark, "t_lake")
    first = {r.table_name: (r.rows, r.published) for r in daily_run.daily_run(spark, tables, lake, "run000000001").collect()}
    items_after_first = StagedItems(spark, f"{lake}/staged_items").current().collect()
    history_after_first = VersionedTable(spark, f"{lake}/clientes_scd").read().collect()
    second = {r.table_name: (r.rows, r.published) for r in daily_run.daily_run(spark, tables, lake, "run000000001").collect()}
    assert first == second
    assert sorted(StagedItems(spark, f"{lake}/staged_items").current().collect(), key=str) == \
        sorted(items_after_first, key=str)
    assert sorted(VersionedTable(spark, f"{lake}/clientes_scd").read().collect(), key=str) == \
        sorted(history_after_first, key=str)
    negatives = staging.stage_items(read_table(spark, tables, "itens_pedido")).where(
        "quantidade < 0 or valor_unitario < 0").count()
    assert first["fct_vendas_diarias"][1] == (negatives == 0)
    assert first["mart_pedidos_status_diario"][1] and first["stg_itens_pedido"][1]
    assert first["stg_itens_pedido"][0] == staging.stage_items(read_table(spark, tables, "itens_pedido")).count()
