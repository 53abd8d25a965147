"""Staging: the newest row per key, cleaned and typed.

Each raw table holds one full snapshot per ingestion day, so staging keeps the row of the
latest ingestion day per key (``dedup_latest``) and only then casts: dedup compares raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import (
    clean_text, fill_label, parse_flag, parse_locale_amount, parse_utc_date,
    parse_utc_timestamp, strip_amount, to_decimal9,
)
from feira.operators.dedup import dedup_latest
from feira.sources import sinks
from feira.sources.raw import read_table

STAGED_ITEM_COLUMNS = ["item_id", "pedido_id", "cliente_id", "produto_id", "data_item",
                       "quantidade", "valor_unitario", "_ingestion_date"]


def newest_customers(clientes: DataFrame) -> DataFrame:
    """Raw newest row per customer: latest day, then greatest raw signup text."""
    return dedup_latest(clientes, ["cliente_id"], ["_ingestion_date", "data_cadastro"])


def clean_customers(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean customer columns: trimmed text, lower email, upper state, typed date."""
    return raw.select(
        "cliente_id",
        clean_text("nome").alias("nome"),
        clean_text("cpf").alias("cpf"),
        clean_text("email", "lower").alias("email"),
        clean_text("cidade").alias("cidade"),
        clean_text("estado", "upper").alias("estado"),
        parse_utc_date("data_cadastro").alias("data_cadastro"),
        fill_label(clean_text("segmento"), "nao_informado").alias("segmento"),
        *keep,
    )


def stage_customers(clientes: DataFrame) -> DataFrame:
    return clean_customers(newest_customers(clientes))


def newest_products(produtos: DataFrame) -> DataFrame:
    return dedup_latest(produtos, ["produto_id"], ["_ingestion_date"])


def clean_products(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        "produto_id",
        clean_text("nome_produto").alias("nome_produto"),
        clean_text("categoria").alias("categoria"),
        parse_locale_amount("preco_tabela").alias("preco_tabela"),
        parse_flag("ativo").alias("ativo"),
        *keep,
    )


def stage_products(produtos: DataFrame) -> DataFrame:
    return clean_products(newest_products(produtos))


def newest_orders(pedidos: DataFrame) -> DataFrame:
    return dedup_latest(pedidos, ["pedido_id"], ["_ingestion_date", "updated_at"])


def clean_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        "pedido_id", "cliente_id", "produto_id", "quantidade",
        strip_amount("valor_unitario").alias("valor_unitario"),
        clean_text("status", "lower").alias("status"),
        parse_utc_timestamp("data_pedido").alias("data_pedido"),
        parse_utc_timestamp("updated_at").alias("updated_at"),
    )


def stage_orders(pedidos: DataFrame) -> DataFrame:
    return clean_orders(newest_orders(pedidos))


def newest_items(itens: DataFrame) -> DataFrame:
    """Raw newest row per item_id (latest ingestion day, then the other raw columns)."""
    return dedup_latest(itens, ["item_id"], ["_ingestion_date"])


def type_items(raw: DataFrame) -> DataFrame:
    """Typed staged items: UTC item time, price as decimal(38,9) with negatives kept."""
    return raw.select(
        "item_id", "pedido_id", "cliente_id", "produto_id",
        parse_utc_timestamp("data_item").alias("data_item"),
        "quantidade",
        to_decimal9("valor_unitario").alias("valor_unitario"),
        "_ingestion_date",
    )


def stage_items(itens: DataFrame) -> DataFrame:
    """Full refresh of staged items from every raw day in one pass."""
    return type_items(newest_items(itens))


def stage_competitor_prices(precos: DataFrame) -> DataFrame:
    """Offers with a price, category cleaned; every day and repeat kept."""
    return (precos.where(F.col("preco").isNotNull())
            .withColumn("categoria", clean_text("categoria")))


def stage_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_customers(read_table(spark, tables_dir, "clientes"))


def stage_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_products(read_table(spark, tables_dir, "produtos"))


def stage_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_orders(read_table(spark, tables_dir, "pedidos"))


def stage_competitor_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_competitor_prices(read_table(spark, tables_dir, "precos_concorrentes"))


def rebuild_items_full_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sinks.publish(stage_items(read_table(spark, tables_dir, "itens_pedido")), "stg_itens_pedido")
