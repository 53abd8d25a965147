"""Source-side jobs over the fetched-page tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.sources import api_pages, html_pages, sinks
from feira.sources.raw import read_table


def _by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return html_pages.extract_offers(read_table(spark, tables_dir, "paginas_concorrentes"))


def offers_from_attributes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return html_pages.explode_offers(_by_rule(spark, tables_dir), "attributes")


def offers_from_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return html_pages.explode_offers(_by_rule(spark, tables_dir), "tables")


def offers_from_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return html_pages.explode_offers(_by_rule(spark, tables_dir), "cards")


def offer_strategy_yields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return html_pages.strategy_yields(_by_rule(spark, tables_dir))


def rejected_competitor_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sinks.publish(html_pages.rejected_pages(_by_rule(spark, tables_dir)), "quarantined_pages")


def api_page_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of sales API pages that every fetch run still lacks."""
    return api_pages.page_gaps(read_table(spark, tables_dir, "paginas_api_dias"))


def api_lost_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that a day's fetch of the sales API missed."""
    return api_pages.lost_orders(read_table(spark, tables_dir, "paginas_api_dias"))
