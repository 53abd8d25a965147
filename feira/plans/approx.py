"""Cheap profiles over the full raw item history: sketches, quantiles, skew, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import parse_utc_timestamp
from feira.plans import staging
from feira.plans.analytics import item_categories
from feira.sources.raw import read_table

# log2 of the HLL sketch size: relative standard error about 1.04 / sqrt(2**14) = 0.8%.
SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_counts(itens: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """HLL sketch estimates of distinct products and customers per item day.

    Each task keeps one small mergeable sketch per day, so the full history costs one pass and
    a tiny shuffle.  The sketches hold exact hash lists while a day is small and switch to HLL
    registers as it grows, so small days are exact and large ones stay within about 0.8%
    (5% is more than six standard errors).
    """
    day = F.to_date(parse_utc_timestamp("data_item")).alias("data")

    def estimate(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")

    return itens.groupBy(day).agg(estimate("produto_id").alias("produtos_aprox"),
                                  estimate("cliente_id").alias("clientes_aprox"))


def approx_unit_price_quantiles(itens: DataFrame, products: DataFrame,
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, p90 and p99 unit price per category from mergeable quantile summaries."""
    priced = item_categories(itens.where(F.col("valor_unitario").isNotNull()), products)
    q = F.percentile_approx("valor_unitario", [0.5, 0.9, 0.99], accuracy)
    return (priced.groupBy("categoria").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("categoria", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_customers(itens: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Customers holding at least ``report_share`` of all item rows (a skew report).

    Counting per customer combines map-side, so even an account with a third of all rows
    costs one partial count per task; the total is one scalar.  The counts are exact, which is
    within any approximation bound, and the share threshold sits between "must report" (1%)
    and "must not report" (0.5%).
    """
    total = itens.select(F.count(F.lit(1)).cast("double")).scalar()
    per_customer = (itens.where(F.col("cliente_id").isNotNull()).groupBy("cliente_id")
                    .agg(F.count(F.lit(1)).cast("double").alias("rows_aprox")))
    return (per_customer.where(F.col("rows_aprox") >= F.lit(report_share) * total)
            .select("cliente_id", "rows_aprox", (F.col("rows_aprox") / total).alias("share")))


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each key with probability ``fraction``, decided only by the key and the seed.

    The same seed gives the same sample under any partitioning or row order.
    """
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000_007))
    return df.where(bucket < F.lit(int(fraction * 1_000_000_007)))


def audit_sample_items(itens: DataFrame, fraction: float = 0.01, seed: int = 20260309) -> DataFrame:
    newest = staging.newest_items(itens)
    return sample_by_key(newest, "item_id", fraction, seed).drop("_ingestion_run_id")


def approx_daily_distinct_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_distinct_counts(read_table(spark, tables_dir, "itens_pedido"))


def approx_unit_price_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = staging.stage_products(read_table(spark, tables_dir, "produtos"))
    return approx_unit_price_quantiles(read_table(spark, tables_dir, "itens_pedido"), products)


def approx_heavy_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_customers(read_table(spark, tables_dir, "itens_pedido"))


def audit_sample_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_sample_items(read_table(spark, tables_dir, "itens_pedido"))
