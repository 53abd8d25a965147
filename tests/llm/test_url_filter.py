from pyspark.sql import functions as F

from feira.llm import url_filter

RULES = [url_filter.UrlRule("allow", "good.example"), url_filter.UrlRule("block", "good.example", "/bad/"),
         url_filter.UrlRule("block", "spam.example")]
ODD = {None: ("", "", None), "no scheme": ("", "", None), "http://A.Good.Example/x?y#z": ("a.good.example", "/x", "good.example/"),
       "http://good.example/bad/1": ("good.example", "/bad/1", "good.example/bad/"), "http://good.example": ("good.example", "", None),
       "x://notgood.example/": ("notgood.example", "/", None), "a://b?c://d/": ("b", "", None)}


def test_parts_and_longest_rule(spark):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(ODD)], "page_id bigint, url string")
    found = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.classify(pages, RULES).collect()}
    assert found == dict(enumerate(ODD.values()))


def test_trees_learn_what_rules_label(spark):
    rows = spark.range(600).select(F.col("id").alias("page_id"), F.when(
        F.col("id") % 2 == 0, F.concat(F.lit("http://spam.example/"), F.col("id") * 99991, F.lit("?a=1&b=2")))
        .otherwise(F.concat(F.lit("https://good.example/about/us"), F.col("id") % 3)).alias("url"))
    new = spark.createDataFrame([(1001, "http://other.example/99812345?a=1&b=2"),
                                 (1002, "https://other.example/about/us1")], "page_id bigint, url string")
    found = {r.page_id: r.verdict for r in url_filter.classify(rows.unionByName(new), RULES)
             .where("rule is null").collect()}
    assert found == {1001: "block", 1002: "allow"}


def test_learns_from_the_whole_table_in_any_order(spark):
    rows = spark.range(0, 4000, 1, 4).select(F.col("id").alias("page_id"), F.when(
        F.col("id") >= 3500, F.concat(F.lit("http://spam.example/"), F.col("id") * 99991, F.lit("?a=1&b=2")))
        .otherwise(F.concat(F.lit("https://good.example/about/us"), F.col("id"))).alias("url"))
    new = spark.createDataFrame([(5001, "http://other.example/99812345?a=1&b=2"),
                                 (5002, "https://other.example/about/us1234")], "page_id bigint, url string")
    pages = rows.unionByName(new)
    found, turned = ({r.page_id: (r.verdict, r.score) for r in url_filter.classify(p, RULES, sample_rows=400)
                      .where("rule is null").collect()} for p in (pages, pages.orderBy(F.desc("page_id"))))
    assert {i: verdict for i, (verdict, _) in found.items()} == {5001: "block", 5002: "allow"}
    assert turned == found


def test_nothing_to_learn_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://x.example/")], "page_id bigint, url string")
    assert [r.verdict for r in url_filter.classify(pages, RULES).collect()] == ["allow"]
    assert url_filter.classify(pages.limit(0), RULES).count() == 0
