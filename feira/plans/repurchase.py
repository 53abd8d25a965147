"""Each customer's chance of buying again soon, learned from how customers went on before.

The same question is asked of the past: at several earlier days, what was known of every customer, and
did they buy in the days that followed?  A logistic model learned from those answers rates customers as
they stand at the cutoff day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.plans import staging
from feira.session import new_run_dir
from feira.sources.raw import read_table

#: Days within which a customer is to buy again.
HORIZON = 60
#: Earlier cutoff days to learn from, HORIZON days apart.
LESSONS = 4
#: Purchase days are counted over these last days, and over all.
RECENT = (30, 90, 180, 365)
#: Customers with both outcomes that a model needs; below, the plain share is used.
ENOUGH = 20


def standing(days: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """What is known of each customer at each cutoff, and whether they bought in the days after it.

    ``days`` has one row per customer and purchase day.  Customers appear from their first one on.
    """
    asked = days.withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in cutoffs]))) \
        .withColumn("ago", F.datediff("cutoff", "day")).where(F.col("ago") >= -HORIZON)
    known = F.col("ago") >= 0
    counts = [F.count_if(known & (F.col("ago") < n)).alias(f"last_{n}") for n in RECENT]
    found = asked.groupBy("cliente_id", "cutoff").agg(
        F.min(F.when(known, F.col("ago"))).alias("since_last"), F.max(F.when(known, F.col("ago"))).alias("since_first"),
        F.count_if(known).alias("all"), *counts, F.max((~known).cast("double")).alias("label")).where("since_last is not null")
    # How long the customer has been silent, measured in their own usual intervals.
    silence = (F.col("since_last") + 1) * F.col("all") / (F.col("since_first") + 1)
    rate = F.log((F.col("all") + 0.5) / (F.col("since_first") + HORIZON))
    return found.select("cliente_id", "cutoff", "label", rate.alias("rate"), F.log1p(silence).alias("silence"),
                        *[F.log1p(c).alias(c) for c in ("since_last", "since_first", "all", *[f"last_{n}" for n in RECENT])])


def predict_repurchase(items: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """``cliente_id, prob_compra``: the chance of a purchase in the HORIZON days after ``cutoff``.

    Customers with a dated purchase up to the cutoff are rated.  By default it lies HORIZON days before
    the latest purchase, so that the outcome can be checked.  Later purchases are never looked at.  With
    too few customers to learn from, all get the share of those that came back before.
    """
    spark, path = items.sparkSession, new_run_dir(items.sparkSession, "repurchase")
    items.where("cliente_id is not null and data_item is not null") \
        .select("cliente_id", F.to_date("data_item").alias("day")).distinct().write.parquet(f"{path}/days")
    bought = spark.read.parquet(f"{path}/days")
    if cutoff is None:
        latest = bought.agg(F.max("day")).first()[0]
        if latest is None:
            return bought.select("cliente_id", F.lit(None).cast("double").alias("prob_compra"))
        cutoff = latest - dt.timedelta(days=HORIZON)
    # Learning goes over the lessons many times, so they are stored as well.
    standing(bought.where(F.col("day") <= F.lit(cutoff)), [cutoff - dt.timedelta(days=HORIZON * i) for i in range(LESSONS + 1)]) \
        .write.parquet(f"{path}/standing")
    known = spark.read.parquet(f"{path}/standing")
    lessons, now = known.where(F.col("cutoff") < F.lit(cutoff)), known.where(F.col("cutoff") == F.lit(cutoff))
    answers = lessons.agg(F.count_if(F.col("label") == 1).alias("came"), F.count_if(F.col("label") == 0).alias("left")).first()
    if min(answers) < ENOUGH:
        return now.select("cliente_id", F.lit((answers.came + 1) / (sum(answers) + 2)).alias("prob_compra"))
    inputs = [c for c in now.columns if c not in ("cliente_id", "cutoff", "label")]
    features = VectorAssembler(inputCols=inputs, outputCol="features")
    model = LogisticRegression(regParam=1e-3).fit(features.transform(lessons).select("features", "label"))
    # The model's own formula, so that tasks need its few numbers only, not the model object.
    odds = sum((F.col(c) * float(w) for c, w in zip(inputs, model.coefficients)), F.lit(model.intercept))
    return now.select("cliente_id", (1 / (1 + F.exp(-odds))).alias("prob_compra"))


def predict_repurchase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_repurchase(staging.stage_items(read_table(spark, tables_dir, "itens_pedido")))
