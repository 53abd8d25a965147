"""Offer extraction from HTML pages and order landing from API replies (made-up pages)."""

import datetime as dt
import json

import pyarrow as pa

from feira.sources import api_pages, html_pages

FETCHED = dt.datetime(2026, 3, 9, 6, 0, 0)

# Made-up competitor pages, one per layout.
ATTRIBUTE_PAGE = """<html><body><section>
<div class="item" data-product=" Chaleira Inox " data-store="Loja Um">
  <span class="item-cat">Casa e Cozinha</span><span class="p">R$ 354,69</span><span>Em estoque</span></div>
<div class="item" data-product="Lanterna LED" data-store="Loja Dois">
  <span class="CATEGORIA">Ferramentas</span><span class="p">R$ 89,90</span><span>Esgotado</span></div>
<div class="item" data-product="   "><span>R$ 1,00</span></div>
</section></body></html>"""
TABLE_PAGE = """<table><tr><th>Produto</th><th>Loja</th><th>Categoria</th><th>Preço</th></tr>
<tr><td>Mouse</td><td>Loja Três</td><td>Informática</td><td>R$ 49,90</td></tr>
<tr><td>Teclado</td><td>Loja Três</td><td>Informática</td><td>R$ 1.299,00 indisponível</td></tr>
<tr><td>Cabo</td><td>R$ 9,99</td></tr>
</table>"""
CARD_PAGE = """<ul><li><div class="card"><h3>Garrafa</h3><p>por apenas 41,25</p><p>Disponível</p></div></li>
<div class="card"><h3>Mochila</h3><p>R$ 260,18</p><p>sem estoque</p><br></div>
<div class="card"><p>R$ 10,00</p></div>
<div class="card" title="Relógio"><p>R$ 1,00</p><p>R$ 2,00</p></div></ul>
<script>var p = "R$ 999,99";</script>"""
BROKEN_PAGE = "<div><p>Em manutenção<div><span>volte logo"


def pages_df(spark, pages):
    rows = [(i, f"https://loja.example/{i}", FETCHED, html) for i, html in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, html string")


def test_attribute_rule(spark):
    by_rule = html_pages.extract_offers(pages_df(spark, [ATTRIBUTE_PAGE]))
    rows = html_pages.explode_offers(by_rule, "attributes").orderBy("ordinal").collect()
    assert [(r.produto, r.loja, r.categoria, r.preco, r.estoque_status) for r in rows] == [
        ("Chaleira Inox", "Loja Um", "Casa e Cozinha", 354.69, "em_estoque"),
        ("Lanterna LED", "Loja Dois", "Ferramentas", 89.9, "indisponivel")]
    assert html_pages.strategy_yields(by_rule).first().strategy == "attributes"


def test_table_rule(spark):
    by_rule = html_pages.extract_offers(pages_df(spark, [TABLE_PAGE]))
    rows = html_pages.explode_offers(by_rule, "tables").orderBy("ordinal").collect()
    assert [(r.ordinal, r.produto, r.loja, r.categoria, r.preco, r.estoque_status) for r in rows] == [
        (0, "Mouse", "Loja Três", "Informática", 49.9, None),
        (1, "Teclado", "Loja Três", "Informática", 1299.0, "indisponivel"),
        (2, "Cabo", "R$ 9,99", None, 9.99, None)]


def test_card_rule_and_script_text_ignored(spark):
    by_rule = html_pages.extract_offers(pages_df(spark, [CARD_PAGE]))
    rows = html_pages.explode_offers(by_rule, "cards").orderBy("ordinal").collect()
    got = [(r.produto, r.preco, r.estoque_status) for r in rows]
    assert ("Garrafa", 41.25, "em_estoque") in got and ("Mochila", 260.18, "indisponivel") in got
    assert all(p != "Relógio" for p, _, _ in got)
    assert got.count(("Garrafa", 41.25, "em_estoque")) == 2
    assert html_pages.strategy_yields(by_rule).first().strategy == "cards"


def test_pages_without_offers_are_rejected_not_failed(spark):
    by_rule = html_pages.extract_offers(pages_df(spark, [BROKEN_PAGE, None, "", ATTRIBUTE_PAGE]))
    rejected = {r.page_id: (r.reason, r.html_chars) for r in html_pages.rejected_pages(by_rule).collect()}
    assert rejected == {0: ("no_offers", len(BROKEN_PAGE)), 1: ("no_html", None), 2: ("no_offers", 0)}
    assert {r.page_id for r in html_pages.winning_offers(by_rule).collect()} == {3}


def test_rows_whose_price_cannot_be_read_are_skipped(spark):
    rows = "".join(f"<tr><td>P{i}</td><td>L</td><td>C</td><td>{p}</td></tr>" for i, p in
                   enumerate(["1.234.56", "1.234,56", "consulte", "7,50"]))
    by_rule = html_pages.extract_offers(pages_df(spark, [f"<table>{rows}</table>"]))
    found = html_pages.explode_offers(by_rule, "tables").orderBy("ordinal").collect()
    assert [(r.ordinal, r.produto, r.preco) for r in found] == [(0, "P1", 1234.56), (1, "P3", 7.5)]


def test_stray_end_tags_separate_text_nodes(spark):
    by_rule = html_pages.extract_offers(pages_df(spark, ["<div title=Casa>Casa</x>10,50</div>"]))
    assert html_pages.explode_offers(by_rule, "cards").first().preco == 10.5
    assert html_pages.page_candidates("<p data-product=a>Casa</x>10,50</p>")["attrs"][0]["text"] == "Casa 10,50"


def test_deeply_nested_pages_copy_no_text_around_their_prices():
    # made-up page: thousands of boxes around two cards
    cards = "<li><b class=cat>Casa</b><h3>Garrafa</h3>41,25</li><li><h3>Pá</h3>9,<i>99</i> 12.345,67</li>"
    found = html_pages.page_candidates("<div>" * 5000 + cards + "texto " * 1000 + "</div>" * 5000)["cards"]
    assert [(c["heading"], c["categoria"], c["text"]) for c in found] == [
        ("Garrafa", "Casa", "Casa Garrafa 41,25"), ("Pá", None, "Pá 9, 99 12.345,67")]


def test_nested_tables_repeat_rows(spark):
    nested = "<table><tr><td><table><tr><td>Pá</td><td>L</td><td>C</td><td>12,00</td></tr></table></td></tr></table>"
    by_rule = html_pages.extract_offers(pages_df(spark, [nested]))
    rows = html_pages.explode_offers(by_rule, "tables").collect()
    assert len(rows) == 3 and {r.preco for r in rows} == {12.0}


def api_page(i, run, page, status, body, fetched=FETCHED):
    return (i, run, page, fetched, status, body)


def test_api_orders_keep_literal_prices_and_drop_refetches(spark):
    # made-up API replies: numbers, text and missing prices, an extra field, a refetch, a 429
    orders = [{"pedido_id": 1, "valor_unitario": 151.3, "canal": "web"},
              {"pedido_id": 2, "valor_unitario": "462.99 BRL", "status": " PAGO "},
              {"pedido_id": 3, "valor_unitario": None, "cliente_id": "7"},
              {"pedido_id": 4, "valor_unitario": 12345678.9, "quantidade": 2.0}, 5, "x"]
    body = json.dumps({"data": orders, "has_next": True, "total_records": 5})
    later = json.dumps({"data": [{"pedido_id": 9, "valor_unitario": 100.0}], "has_next": False,
                        "total_records": 5})
    rows = [api_page(1, "r1", 1, 200, body), api_page(2, "r1", 2, 200, later),
            api_page(3, "r1", 2, 200, later, FETCHED + dt.timedelta(seconds=5)),
            api_page(4, "r1", 3, 429, '{"erro": "limite"}'), api_page(5, "r1", 4, 200, '{"data": [')]
    pages = spark.createDataFrame(rows, "page_id bigint, run_id string, page int, fetched_at timestamp, http_status int, body string")
    out = {r.pedido_id: r for r in api_pages.flatten_api_pages(pages).collect()}
    assert sorted(out) == [1, 2, 3, 4, 9]
    assert out[1].valor_unitario == "151.3" and out[2].valor_unitario == "462.99 BRL"
    assert out[3].valor_unitario is None and out[3].cliente_id is None
    assert out[4].valor_unitario == "12345678.9" and out[4].quantidade is None
    assert out[9].valor_unitario == "100.0" and out[2].status == " PAGO "
    assert out[1]._ingestion_date == dt.date(2026, 3, 9) and out[1]._ingestion_run_id == "r1"
    m = api_pages.api_page_metrics(pages).first()
    assert (m.pages_read, m.rows_loaded, m.total_records, m.null_cliente_id) == (2, 5, 5, 4)
    types = {(r.field, r.type_family): r for r in api_pages.field_type_profile(pages).collect()}
    assert types[("valor_unitario", "number")].n == 4 and types[("valor_unitario", "string")].sample == '"462.99 BRL"'
    assert types[("cliente_id", "string")].mixed and not types[("pedido_id", "integer")].mixed


def test_large_batches_of_replies_are_decoded_in_pieces():
    size = api_pages.PIECE_BYTES
    bodies = [None, "", "a" * (3 * size), *["b" * (size // 4)] * 30, None]  # made-up text
    batch = pa.record_batch({"page_id": list(range(len(bodies))), "body": bodies})
    pieces = list(api_pages._pieces([batch, batch.slice(0, 0)]))
    assert pa.Table.from_batches(pieces) == pa.Table.from_batches([batch])
    texts = [[len(b or "") for b in piece.column("body").to_pylist()] for piece in pieces]
    assert all(sum(t[1:]) <= size for t in texts)
