"""Learning jobs over competitor offers and sales history.

* ``predict_offer_category`` fills the category of offers scraped without one, with a naive
  Bayes model over product-name words and the store, trained on offers that have a category.
* ``match_competitor_products`` links scraped product names to catalogue products by an exact
  similarity join on character trigrams (Jaccard), for a per-product price gap.
* ``forecast_category_demand`` forecasts daily units per category with a per-category
  trend-plus-weekday least-squares model fitted on the recent daily series.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira._workers import ship_by_value
from feira.functions import clean_text
from feira.plans import staging
from feira.plans.analytics import item_categories
from feira.sources.raw import read_table

# Accented letters and their plain forms, for accent-insensitive keys.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
PLAIN = "aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN"


def fold(c) -> F.Column:
    """Lower case without accents: the key under which spellings of one word meet."""
    return F.lower(F.translate(c, ACCENTED, PLAIN))


# -- category prediction ------------------------------------------------------------------


#: Keeps a product that should be whole, such as 0.55 * 100, from being rounded up.
ROUNDING = 1e-6


def canonical_categories(offers: DataFrame, products: DataFrame) -> DataFrame:
    """Map each folded category key to one spelling, preferring the catalogue's."""
    own = products.select(F.col("categoria")).where(F.col("categoria").isNotNull()) \
        .select(fold("categoria").alias("key"), F.struct(F.lit(1), "categoria").alias("s"))
    seen = offers.select(clean_text("categoria").alias("categoria")).where(F.col("categoria").isNotNull()) \
        .select(fold("categoria").alias("key"), F.struct(F.lit(0), "categoria").alias("s"))
    return own.unionByName(seen).groupBy("key").agg(F.max("s")["categoria"].alias("label"))


def offer_features(offers: DataFrame) -> DataFrame:
    words = F.split(fold(F.coalesce("produto", F.lit(""))), r"[^a-z0-9]+")
    store = F.concat(F.lit("loja="), fold(F.coalesce("loja", F.lit("?"))))
    tokens = F.array_union(F.filter(words, lambda w: w != ""),
                           F.array(store))
    return offers.withColumn("tokens", tokens)


def train_category_model(labelled: DataFrame, smoothing: float = 1.0):
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="skip")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18)
    nb = NaiveBayes(featuresCol="features", labelCol="label_idx", smoothing=smoothing,
                    modelType="multinomial")
    return Pipeline(stages=[indexer, tf, nb]).fit(offer_features(labelled))


def apply_category_model(model, offers: DataFrame) -> DataFrame:
    indexer, tf, nb = model.stages
    to_label = IndexToString(inputCol="prediction", outputCol="categoria_prevista",
                             labels=indexer.labels)
    scored = to_label.transform(nb.transform(tf.transform(offer_features(offers))))
    return scored.withColumn("confianca", F.array_max(vector_to_array("probability")))


def labelled_offers(offers: DataFrame, products: DataFrame) -> DataFrame:
    canon = canonical_categories(offers, products)
    keyed = offers.withColumn("key", fold(clean_text("categoria")))
    return keyed.join(canon, "key", "left").drop("key")


def predict_offer_category(offers: DataFrame, products: DataFrame) -> DataFrame:
    """Offers without a category, with the predicted category and its probability."""
    data = labelled_offers(offers, products)
    model = train_category_model(data.where(F.col("label").isNotNull()))
    missing = data.where(F.col("label").isNull())
    return apply_category_model(model, missing).select(
        "produto", "loja", "preco", "estoque_status", "_ingestion_date", "_ingestion_run_id",
        "categoria_prevista", "confianca")


# -- fuzzy product matching -----------------------------------------------------------------


def trigrams(name) -> F.Column:
    """Distinct character trigrams of a folded, space-normalized, padded name."""
    norm = F.concat(F.lit("  "), F.regexp_replace(fold(F.trim(name)), r"\s+", " "), F.lit(" "))
    n = F.length(norm)
    return F.array_distinct(F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(norm, i, 3)))


def similarity_join(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """All (left id, right id) pairs with Jaccard similarity >= threshold, found exactly.

    Prefix filtering: tokens are ordered by global frequency (rarest first); two sets whose
    similarity reaches the threshold must share a token within their first
    ``|x| - ceil(t |x|) + 1`` tokens, so candidates come only from rare prefix tokens; pairs
    whose sizes cannot reach the threshold are skipped, and the rest are verified on the full
    sets.  Every pair at or above the threshold is found; none is capped or dropped.
    Inputs: (id, tokens array).  Output: lid, rid, similarity.
    """
    freq = (left.select(F.explode("tokens").alias("t"))
            .unionByName(right.select(F.explode("tokens").alias("t")))
            .groupBy("t").agg(F.count(F.lit(1)).alias("f")))

    def prefixes(side: DataFrame, id_name: str, size_name: str) -> DataFrame:
        exploded = side.select(F.col("id").alias(id_name), F.size("tokens").alias(size_name),
                               F.explode("tokens").alias("t")).join(freq, "t")
        w = Window.partitionBy(id_name).orderBy("f", "t")
        keep = F.col(size_name) - F.ceil(F.lit(threshold) * F.col(size_name) - ROUNDING) + 1
        return (exploded.withColumn("pos", F.row_number().over(w))
                .where(F.col("pos") <= keep).select(id_name, size_name, "t"))

    # Sets can only reach the threshold when t|x| <= |y| <= |x|/t (length filter).
    sizes_fit = ((F.col("rn") >= F.lit(threshold) * F.col("ln") - ROUNDING)
                 & (F.col("ln") >= F.lit(threshold) * F.col("rn") - ROUNDING))
    candidates = (prefixes(left, "lid", "ln").join(prefixes(right, "rid", "rn"), "t")
                  .where(sizes_fit).select("lid", "rid").distinct())
    lt = left.select(F.col("id").alias("lid"), F.col("tokens").alias("lt"))
    rt = right.select(F.col("id").alias("rid"), F.col("tokens").alias("rt"))
    inter = F.size(F.array_intersect("lt", "rt"))
    sim = inter / (F.size("lt") + F.size("rt") - inter)
    return (candidates.join(lt, "lid").join(rt, "rid")
            .select("lid", "rid", sim.alias("similarity")).where(F.col("similarity") >= threshold))


def match_competitor_products(offers: DataFrame, products: DataFrame,
                              threshold: float = 0.5) -> DataFrame:
    """Best catalogue match per scraped name, with mean competitor price and the gap."""
    names = (offers.where(F.col("produto").isNotNull()).groupBy("produto")
             .agg(F.avg("preco").alias("preco_medio_concorrencia"), F.count(F.lit(1)).alias("ofertas")))
    left = names.select(F.col("produto").alias("id"), trigrams("produto").alias("tokens"))
    catalogue = products.where(F.col("nome_produto").isNotNull())
    right = catalogue.select(F.col("produto_id").alias("id"), trigrams("nome_produto").alias("tokens"))
    pairs = similarity_join(left, right, threshold)
    best = (pairs.groupBy("lid")
            .agg(F.max(F.struct("similarity", (-F.col("rid")).alias("neg"))).alias("b"))
            .select(F.col("lid").alias("produto"), F.col("b.similarity").alias("similaridade"),
                    (-F.col("b.neg")).alias("produto_id")))
    own = catalogue.select("produto_id", "nome_produto", "categoria",
                           F.col("preco_tabela").cast("double").alias("preco_tabela"))
    gap = F.round(F.try_divide(F.col("preco_tabela") - F.col("preco_medio_concorrencia"),
                               F.col("preco_medio_concorrencia")) * 100, 2)
    return (best.join(names, "produto").join(own, "produto_id")
            .select("produto", "produto_id", "nome_produto", "categoria", "similaridade", "ofertas",
                    "preco_medio_concorrencia", "preco_tabela", gap.alias("gap_percentual")))


# -- demand forecast ------------------------------------------------------------------------

FORECAST_SCHEMA = T.StructType([
    T.StructField("categoria", T.StringType()), T.StructField("data", T.DateType()),
    T.StructField("unidades_previstas", T.DoubleType()),
    T.StructField("dias_historico", T.IntegerType())])


def daily_category_units(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units per (item day, category): the small series the forecast is fitted on."""
    return (item_categories(items.where(F.col("data_item").isNotNull()), products)
            .groupBy("categoria", F.to_date("data_item").alias("data"))
            .agg(F.sum("quantidade").cast("double").alias("unidades")))


#: Days after which a day of history weighs half as much in the forecast.
HALF_LIFE_DAYS = 90


def fit_and_forecast(series: pd.DataFrame, horizon: int, window: int | None, until: dt.date) -> pd.DataFrame:
    """Least squares on [1, t, weekday dummies] over the days up to ``until``.

    Every day counts, recent ones more; days with more returns than sales count as they are, and
    days without a known quantity as 0.  ``window`` limits the fit to the last
    days; without it the whole history is used.
    """
    cat = series["categoria"].iloc[0]
    s = series.set_index(pd.to_datetime(series["data"]))["unidades"].sort_index()
    end = pd.Timestamp(until)
    start = s.index.min()
    if window is not None:
        start = max(start, end - pd.Timedelta(days=window - 1))
    idx = pd.date_range(start, end, freq="D")
    y = s.reindex(idx).fillna(0.0).to_numpy()

    def design(days: pd.DatetimeIndex, t0: int) -> np.ndarray:
        t = np.arange(t0, t0 + len(days), dtype=float)
        dow = np.eye(7)[days.dayofweek][:, 1:]
        return np.column_stack([np.ones(len(days)), t, dow])

    x = design(idx, 0)
    weight = 0.5 ** (np.arange(len(idx))[::-1] / (2 * HALF_LIFE_DAYS))  # square root of the weight
    coef, *_ = np.linalg.lstsq(x * weight[:, None], y * weight, rcond=None)
    future = pd.date_range(end + pd.Timedelta(days=1), periods=horizon, freq="D")
    pred = np.clip(design(future, len(idx)) @ coef, 0, None)
    return pd.DataFrame({"categoria": cat, "data": future.date, "unidades_previstas": pred,
                         "dias_historico": len(idx)})


def forecast_category_demand(items: DataFrame, products: DataFrame, horizon: int = 28,
                             window: int | None = None, until: dt.date | None = None) -> DataFrame:
    """Daily units per category for the ``horizon`` days after ``until`` (default: last day)."""
    series = daily_category_units(items, products)
    if until is None:
        until = series.agg(F.max("data")).first()[0]
    else:
        series = series.where(F.col("data") <= F.lit(until))
    return series.groupBy("categoria").applyInPandas(
        lambda pdf: fit_and_forecast(pdf, horizon, window, until), FORECAST_SCHEMA)


# -- jobs ---------------------------------------------------------------------------------


def predict_offer_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = staging.stage_products(read_table(spark, tables_dir, "produtos"))
    return predict_offer_category(read_table(spark, tables_dir, "precos_concorrentes"), products)


def match_competitor_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = staging.stage_products(read_table(spark, tables_dir, "produtos"))
    return match_competitor_products(read_table(spark, tables_dir, "precos_concorrentes"), products)


def forecast_category_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = staging.stage_items(read_table(spark, tables_dir, "itens_pedido"))
    products = staging.stage_products(read_table(spark, tables_dir, "produtos"))
    return forecast_category_demand(items, products)


ship_by_value(__name__)
