"""Analytics and approximate jobs against brute-force restatements."""

import datetime as dt
import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from feira.functions import line_amount
from feira.operators.graph import connected_components
from feira.plans import analytics, approx, identity, ml, staging
from feira.sources.raw import read_table


def tables(scale="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_revenue_as_of_day_matches_day_by_day_restaging(spark):
    itens = read_table(spark, tables(), "itens_pedido")
    got = {(r.as_of, r.month): (r.itens, r.unidades, r.receita_total)
           for r in analytics.revenue_as_of_day(itens).collect()}
    days = sorted(r[0] for r in itens.select("_ingestion_date").distinct().collect())
    want = {}
    for day in days:
        staged = staging.stage_items(itens.where(F.col("_ingestion_date") <= day))
        for r in (staged.groupBy(analytics.month_of("data_item").alias("m"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("quantidade").alias("u"),
                       F.round(F.sum(line_amount("quantidade", "valor_unitario")), 2).cast("decimal(38,2)").alias("r"))
                  .collect()):
            want[(day, r.m)] = (r.n, r.u, r.r)
    assert got == want


def test_top_products_match_pandas(spark):
    items = staging.stage_items(read_table(spark, tables(), "itens_pedido"))
    products = staging.stage_products(read_table(spark, tables(), "produtos"))
    got = [(r.categoria, r.rank, r.produto_id) for r in
           analytics.top_products_by_category(items, products).orderBy("categoria", "rank").collect()]
    per = (analytics.item_categories(items.where("produto_id is not null"), products)
           .groupBy("categoria", "produto_id")
           .agg(F.sum(line_amount("quantidade", "valor_unitario")).alias("rev"))
           .where("rev is not null").toPandas())
    per = per.sort_values(["categoria", "rev", "produto_id"], ascending=[True, False, True])
    per["rank"] = per.groupby("categoria").cumcount() + 1
    want = [(c, int(k), int(p)) for c, k, p in per[per["rank"] <= 10][["categoria", "rank", "produto_id"]].itertuples(index=False)]
    assert got == want


def test_reconciliation_balances(spark):
    out = analytics.mart_reconciliation_job(spark, tables("sf0.01")).collect()
    assert out and all(r.balanced for r in out)


def test_order_status_transitions(spark):
    cols = "pedido_id bigint, cliente_id bigint, produto_id bigint, quantidade bigint, valor_unitario string, status string, data_pedido string, updated_at string, _ingestion_date date, _ingestion_run_id string"
    d1, d2, d3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)
    rows = [(1, 1, 1, 1, "1", "pendente", None, "a", d1, "r"), (1, 1, 1, 1, "1", " PAGO", None, "b", d2, "r"),
            (2, 1, 1, 1, "1", "pago", None, "a", d2, "r"), (1, 1, 1, 1, "1", "pago", None, "c", d3, "r"),
            (3, 1, 1, 1, "1", None, None, "a", d3, "r")]
    out = sorted((r.ingestion_date, r.from_status, r.to_status, r.pedidos) for r in
                 analytics.order_status_transitions(spark.createDataFrame(rows, cols)).collect())
    assert out == [(d2, "novo", "pago", 1), (d2, "pendente", "pago", 1), (d3, "novo", None, 1)]


def test_identity_groups_match_union_find(spark):
    stg = staging.stage_customers(read_table(spark, tables("sf0.01"), "clientes"))
    got = {r.cliente_id: (r.group_id, r.group_size) for r in identity.customer_identity_groups(stg).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    owners = defaultdict(list)
    for r in identity.identity_links(stg).collect():
        owners[r.identifier].append(r.cliente_id)
    for ids in owners.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {n: (min(g), len(g)) for g in groups.values() if len(g) > 1 for n in g}
    assert got == want


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, f"e{i}") for i in range(1, 9)] + [(i + 1, f"e{i}") for i in range(1, 8)],
                                  "node bigint, identifier string")
    out = {r.node: r.component for r in connected_components(links).collect()}
    assert out == {i: 1 for i in range(1, 9)}


def test_similarity_join_is_exact(spark):
    # made-up product names with near duplicates
    left_names = ["Furadeira Bosch 500W", "Panela de Pressão 4L", "Fone Bluetooth X", "Mesa"]
    right_names = ["Furadeira Bosh 500 W", "Panela Pressão 4 L", "Fone Bluetooth XL", "Cadeira", "Mesa"]
    left = spark.createDataFrame([(n,) for n in left_names], "id string").select("id", ml.trigrams("id").alias("tokens"))
    right = spark.createDataFrame([(i, n) for i, n in enumerate(right_names)], "id bigint, n string") \
        .select("id", ml.trigrams("n").alias("tokens"))
    for t in (0.3, 0.5, 0.7):
        got = {(r.lid, r.rid) for r in ml.similarity_join(left, right, t).collect()}
        lt = {r.id: set(r.tokens) for r in left.collect()}
        rt = {r.id: set(r.tokens) for r in right.collect()}
        want = {(a, b) for a, x in lt.items() for b, y in rt.items() if len(x & y) / len(x | y) >= t}
        assert got == want


def test_approx_distinct_within_five_percent(spark):
    itens = read_table(spark, tables("sf0.01"), "itens_pedido")
    got = {r.data: r for r in approx.approx_daily_distinct_counts(itens).collect()}
    exact = (itens.groupBy(approx.F.to_date(approx.parse_utc_timestamp("data_item")).alias("d"))
             .agg(F.count_distinct("produto_id").alias("p"), F.count_distinct("cliente_id").alias("c")).collect())
    for r in exact:
        assert abs(got[r.d].produtos_aprox - r.p) <= 0.05 * r.p
        assert abs(got[r.d].clientes_aprox - r.c) <= 0.05 * r.c


def test_quantile_ranks_within_bounds(spark):
    itens = read_table(spark, tables("sf0.01"), "itens_pedido")
    products = staging.stage_products(read_table(spark, tables("sf0.01"), "produtos"))
    got = {r.categoria: r for r in approx.approx_unit_price_quantiles(itens, products).collect()}
    prices = (analytics.item_categories(itens.where("valor_unitario is not null"), products)
              .groupBy("categoria").agg(F.sort_array(F.collect_list("valor_unitario")).alias("v")).collect())
    for r in prices:
        v, n = r.v, len(r.v)
        assert got[r.categoria].n == n
        for q, value in ((0.5, got[r.categoria].p50), (0.9, got[r.categoria].p90), (0.99, got[r.categoria].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_customers_rules(spark):
    itens = read_table(spark, tables("sf0.01"), "itens_pedido")
    n = itens.count()
    exact = {r.cliente_id: r["count"] for r in itens.where("cliente_id is not null").groupBy("cliente_id").count().collect()}
    got = {r.cliente_id: r for r in approx.heavy_customers(itens).collect()}
    assert all(c in got for c, k in exact.items() if k >= 0.01 * n)
    assert all(exact[c] >= 0.005 * n for c in got)
    assert all(abs(r.rows_aprox - exact[c]) <= 0.001 * n for c, r in got.items())


def test_sample_is_repeatable_and_sized(spark):
    itens = read_table(spark, tables("sf0.01"), "itens_pedido")
    a = {r.item_id for r in approx.audit_sample_items(itens, seed=5).collect()}
    b = {r.item_id for r in approx.audit_sample_items(itens.repartition(7), seed=5).collect()}
    c = {r.item_id for r in approx.audit_sample_items(itens, seed=6).collect()}
    m = staging.newest_items(itens).count()
    assert a == b and a != c
    assert abs(len(a) - 0.01 * m) <= 4 * math.sqrt(m * 0.01 * 0.99)


def test_category_model_beats_majority_on_held_out_offers(spark):
    offers = read_table(spark, tables("sf0.1"), "precos_concorrentes")
    products = staging.stage_products(read_table(spark, tables("sf0.1"), "produtos"))
    data = ml.labelled_offers(offers, products).where("label is not null")
    train, test = data.randomSplit([0.8, 0.2], seed=11)
    model = ml.train_category_model(train)
    scored = ml.apply_category_model(model, test)
    accuracy = scored.where(F.col("categoria_prevista") == F.col("label")).count() / scored.count()
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > 0.6 and accuracy > 2 * majority


def test_forecast_beats_mean_baseline_on_held_out_weeks(spark):
    items = staging.stage_items(read_table(spark, tables("sf0.1"), "itens_pedido"))
    products = staging.stage_products(read_table(spark, tables("sf0.1"), "produtos"))
    daily = ml.daily_category_units(items, products).toPandas()
    last = daily["data"].max()
    cut = last - dt.timedelta(days=28)
    fc = ml.forecast_category_demand(items, products, horizon=28, until=cut).toPandas()
    assert len(fc) == 28 * daily["categoria"].nunique() and (fc["unidades_previstas"] >= 0).all()
    model_err = base_err = 0.0
    for cat, g in daily.groupby("categoria"):
        s = g.set_index("data")["unidades"]
        idx = [cut + dt.timedelta(days=i) for i in range(1, 29)]
        actual = s.reindex(idx, fill_value=0.0).to_numpy()
        hist = s[(s.index > cut - dt.timedelta(days=182)) & (s.index <= cut)]
        baseline = hist.sum() / 182
        pred = fc[fc["categoria"] == cat].sort_values("data")["unidades_previstas"].to_numpy()
        model_err += abs(pred - actual).sum()
        base_err += abs(baseline - actual).sum()
    assert model_err <= 1.1 * base_err


def test_cohort_retention_matches_pandas(spark):
    items = staging.stage_items(read_table(spark, tables("sf0.01"), "itens_pedido"))
    got = {(r.cohort_month, r.months_since): (r.customers, r.cohort_customers)
           for r in analytics.cohort_retention(items).collect()}
    pdf = items.where("cliente_id is not null and data_item is not null").select(
        "cliente_id", F.trunc(F.to_date("data_item"), "month").alias("m")).toPandas().drop_duplicates()
    first = pdf.groupby("cliente_id")["m"].min().rename("c")
    pdf = pdf.join(first, on="cliente_id")
    pdf["k"] = [(m.year - c.year) * 12 + m.month - c.month for m, c in zip(pdf["m"], pdf["c"])]
    counts = pdf.groupby(["c", "k"]).size()
    want = {(c, int(k)): (int(n), int(counts[(c, 0)])) for (c, k), n in counts.items()}
    assert got == want


def test_stale_offers_match_python(spark):
    from collections import defaultdict as dd

    d = [dt.date(2026, 3, i) for i in range(2, 9)]
    # made-up offers: steady, changed, two prices in one day, NULL store, NULL prices
    rows = ([("Fone", "A", 10.0, x) for x in d] + [("Fone", "B", 10.0, x) for x in d[:4]]
            + [("Fone", "B", 12.0, x) for x in d[4:]] + [("Bola", "A", 5.0, d[0]), ("Bola", "A", 6.0, d[1]),
                                                       ("Bola", "A", 6.0, d[1]), ("Bola", "A", 6.0, d[2])]
            + [("Pá", None, 3.0, x) for x in d[2:]] + [("Mesa", "C", 9.0, d[5]), ("Mesa", "C", 8.0, d[6]),
                                                      ("Mesa", "C", 9.0, d[6])]
            + [("Lixa", "A", None, x) for x in d] + [("Cola", "A", 1.0, d[0]), ("Cola", "A", 1.0, d[3])])
    precos = spark.createDataFrame([(p, lj, pr, "em_estoque", day, "r") for p, lj, pr, day in rows],
                                   "produto string, loja string, preco double, estoque_status string, "
                                   "_ingestion_date date, _ingestion_run_id string")
    got = {(r.produto, r.loja): (r.preco, r.dias_sem_mudanca, r.desde, r.ultima_oferta)
           for r in analytics.stale_competitor_offers(precos, min_days=2).collect()}
    days = dd(lambda: dd(set))
    for p, lj, pr, day in rows:
        if pr is not None:
            days[(p, lj)][day].add(pr)
    want = {}
    for key, by_day in days.items():
        ordered = sorted(by_day)
        last = by_day[ordered[-1]]
        if len(last) != 1:
            continue
        streak = [ordered[-1]]
        for day in reversed(ordered[:-1]):
            if by_day[day] != last:
                break
            streak.append(day)
        if len(streak) >= 2:
            want[key] = (next(iter(last)), len(streak), streak[-1], ordered[-1])
    assert got == want
    assert set(got) == {("Fone", "A"), ("Fone", "B"), ("Bola", "A"), ("Pá", None), ("Cola", "A")}
