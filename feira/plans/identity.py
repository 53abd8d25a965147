"""Customer ids that likely belong to one person, and the one record made of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import clean_text, line_amount, round_money
from feira.operators.graph import connected_components
from feira.plans import staging
from feira.session import work_dir
from feira.sources.raw import read_table


def identity_links(stg: DataFrame) -> DataFrame:
    """(cliente_id, identifier) for normalized 11-digit tax ids and non-blank emails."""
    digits = F.regexp_replace("cpf", r"[^0-9]", "")
    cpf = stg.select("cliente_id", F.when(F.length(digits) == 11, F.concat(F.lit("cpf:"), digits)).alias("identifier"))
    email = stg.select("cliente_id", F.concat(F.lit("email:"), clean_text("email", "lower")).alias("identifier"))
    return cpf.unionByName(email).where(F.col("identifier").isNotNull())


def customer_identity_groups(stg: DataFrame) -> DataFrame:
    """Staged ids in groups of two or more: group_id = smallest id, group_size = ids in it."""
    comps = connected_components(identity_links(stg), "cliente_id", "identifier")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comps.join(sizes, "component").where(F.col("group_size") >= 2)
            .select("cliente_id", F.col("component").alias("group_id"), "group_size"))


def customer_identity_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work_dir(spark)
    return customer_identity_groups(staging.stage_customers(read_table(spark, tables_dir, "clientes")))


def unified_customers(stg: DataFrame, items: DataFrame) -> DataFrame:
    """One row per person, with the purchases of all the person's customer ids added up.

    The smallest id names the person; name and email come from the smallest id that has them.
    Purchases are summed per customer and order before they meet the persons, so an order that
    several ids share counts once, and a large account brings one row per order.
    """
    groups = customer_identity_groups(stg).select("cliente_id", "group_id")
    persons = stg.select("cliente_id", "nome", "email").join(groups, "cliente_id", "left") \
        .withColumn("pessoa_id", F.coalesce("group_id", "cliente_id"))

    def first(column: str) -> F.Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("cliente_id"))).alias(column)

    records = persons.groupBy("pessoa_id").agg(
        F.sort_array(F.collect_list("cliente_id")).alias("cliente_ids"), first("nome"), first("email"))
    orders = items.where("cliente_id is not null").groupBy("cliente_id", "pedido_id").agg(
        F.count(F.lit(1)).alias("itens"), F.sum(line_amount("quantidade", "valor_unitario")).alias("_receita"))
    bought = (orders.join(persons.select("cliente_id", "pessoa_id"), "cliente_id").groupBy("pessoa_id", "pedido_id")
              .agg(F.sum("itens").alias("itens"), F.sum("_receita").alias("_receita"))
              .groupBy("pessoa_id").agg(F.count("pedido_id").alias("pedidos"), F.sum("itens").alias("itens"),
                                        F.sum("_receita").alias("_receita")))
    return records.join(bought, "pessoa_id", "left").select(
        "pessoa_id", "cliente_ids", "nome", "email", F.coalesce("pedidos", F.lit(0)).alias("pedidos"),
        F.coalesce("itens", F.lit(0)).alias("itens"), round_money("_receita").alias("receita_total"))


def unified_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work_dir(spark)
    return unified_customers(staging.stage_customers(read_table(spark, tables_dir, "clientes")),
                             staging.stage_items(read_table(spark, tables_dir, "itens_pedido")))
