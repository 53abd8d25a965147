"""URL filtering with allow and block rules, and boosted trees for URLs no rule covers.

Rules name a host and the start of a path; a URL follows the longest rule that fits.  URLs that a
rule decides are labelled examples: from a sample of them all, gradient-boosted trees learn
to judge the rest by lexical features (lengths, depth, digits, entropy, parameters, and how often
URLs under the same host ending are blocked).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.common import let, saved

#: Labelled URLs that the trees learn from, about, if the table has more.
SAMPLE_ROWS = 20_000


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to a slash, query or fragment; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def decide(host: Column, path: Column, rules: list[UrlRule], field: str) -> Column:
    """``field`` of the longest rule that fits; NULL if none does.  For rule lists kept by hand."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, field))).otherwise(found)
    return found


def features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Lexical features of a URL by name."""
    url = F.coalesce(url, F.lit(""))

    def count(text: Column, characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    def entropy(text: Column) -> Column:
        letters = F.array_distinct(F.split(text, ""))
        shares = F.transform(letters, lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit(""))))
                             / F.greatest(F.length(text), F.lit(1)))
        return F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p))
                           .otherwise(0.0))

    return {
        "length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
        "host_depth": count(host, "."), "path_depth": count(path, "/"), "hyphens": count(host, "-"),
        "digit_share": count(url, "0123456789") / F.greatest(F.length(url), F.lit(1)),
        "entropy": let(url, entropy), "parameters": count(url, "&=") - count(path, "&="),
        "secure": url.startswith("https").cast("int"),
    }


def classify(pages: DataFrame, rules: list[UrlRule], id_column: str = "page_id",
             url_column: str = "url", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row.

    ``rule`` is the deciding rule's host and path, or NULL where the trees decide; ``score`` is
    their chance for ``block``, also where a rule overrides it.  NULL and malformed URLs have an
    empty host and path and are judged by the trees.  If the rules label nothing, or everything
    alike, there is nothing to learn: the one label, or else ``allow``, holds for the rest.
    Verdicts do not depend on the order of rows: a hash of URL and id picks what is learned from.
    """
    parts = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url")) \
        .withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    ending = F.concat_ws(".", F.slice(F.reverse(F.split("host", r"\.")), 1, 2))
    known = parts.withColumn("rule", decide(F.col("host"), F.col("path"), rules, "name")) \
        .withColumn("ruling", decide(F.col("host"), F.col("path"), rules, "verdict")) \
        .withColumn("ending", ending) \
        .select("*", *[v.cast("double").alias(k) for k, v in
                       features(F.col("url"), F.col("host"), F.col("path")).items()])
    labelled = known.where("ruling is not null").withColumn("label", (F.col("ruling") == "block").cast("double"))
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    total = sum(sizes.values())
    share = sizes.get(1.0, 0) / max(total, 1)
    if len(sizes) < 2:
        return known.select("page_id", "host", "path", "rule",
                            F.coalesce("ruling", F.lit("block" if share else "allow")).alias("verdict"),
                            F.lit(share).alias("score"))
    # Half the sample for each label, or more if the other has fewer rows; weights restore their shares.
    rates = {label: min(1.0, max(sample_rows / 2, sample_rows - total + n) / n) for label, n in sizes.items()}
    weights = {label: min(1.0, sample_rows / total) / rate for label, rate in rates.items()}

    def by_label(values: dict[float, float]) -> Column:
        return F.when(F.col("label") == 1, values[1.0]).otherwise(values[0.0])

    sample = saved(labelled.withColumn("pick", F.pmod(F.xxhash64("url", "page_id"), F.lit(1 << 53)))
                   .where(F.col("pick") < by_label(rates) * (1 << 53))
                   .withColumn("weight", by_label(weights)), "url_sample")
    # Host endings seen in the sample, so no more than its rows; rare ones lean to the mean.
    blocked, allowed = F.sum("label") * weights[1.0], F.sum(1 - F.col("label")) * weights[0.0]
    endings = saved(sample.groupBy(F.col("ending").alias("of")).agg(
        ((blocked + 5 * share) / (blocked + allowed + 5)).alias("ending_blocked")), "url_endings")
    names = [*features(F.col("url"), F.col("host"), F.col("path")), "ending_blocked"]

    def described(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(endings), F.col("ending") == F.col("of"), "left") \
            .fillna(share, ["ending_blocked"])

    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7, weightCol="weight")
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), trees]) \
        .fit(described(sample).coalesce(1).sortWithinPartitions("pick", "url", "page_id"))
    score = F.element_at(vector_to_array("probability"), 2)
    return model.transform(described(known)).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruling", F.when(score > 0.5, "block").otherwise("allow")).alias("verdict"),
        score.alias("score"))
