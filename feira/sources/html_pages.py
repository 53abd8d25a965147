"""Competitor offers from a table of fetched HTML pages.

Three layout rules exist, tried in order per page; the first that yields any offer wins:

* ``attributes`` - every element carrying a non-blank ``data-product`` attribute;
* ``tables``     - every ``tr`` under a ``table`` whose first price can be read;
* ``cards``      - every ``div``/``li``/``article`` whose text holds exactly one price and that
  has a title (``title``, ``data-product``, or the first heading/span/strong).  Prices are counted
  from the innermost elements up, so the text of the many elements around them is never copied.

Pages are parsed leniently (unclosed and void tags, no text from script, style or comments).
The Python part is only the tree walk: one Arrow-batched pass per partition that returns, per
page, the candidate elements with their attributes and text.  Price reading, stock keywords,
candidate filtering, ordinals and the choice of rule are Spark array expressions on the same
row, so extraction needs no shuffle.  A page where no rule yields an offer is a reject row,
never a job failure.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from feira._workers import ship_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.functions.parse import PRICE_PATTERN, classify_stock, extract_price

# Elements that never hold content, so they are closed as soon as they open.
VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem",
    "meta", "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame",
    "image", "isindex", "nextid", "spacer",
})
# Elements whose content is not text.
SKIPPED_TEXT_TAGS = frozenset({"script", "style"})
CARD_TAGS = ("div", "li", "article")
TITLE_TAGS = ("h1", "h2", "h3", "h4", "span", "strong")
STRATEGIES = ("attributes", "tables", "cards")
_PRICE = re.compile(PRICE_PATTERN, re.ASCII)


class _Node:
    """An element with its number of prices and its first descendants that name title and category."""

    __slots__ = ("tag", "attrs", "children", "prices", "heading", "category")

    def __init__(self, tag: str, attrs: dict):
        self.tag, self.attrs, self.children = tag, attrs, []
        self.prices, self.heading, self.category = 0, None, None

    def elements(self):
        """Descendant elements in document order (not including self)."""
        stack = list(reversed([c for c in self.children if isinstance(c, _Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, _Node)]))

    def strings(self):
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            elif node.tag not in SKIPPED_TEXT_TAGS:
                stack.extend(reversed(node.children))

    def text(self, sep: str) -> str:
        """Stripped non-empty text nodes joined by ``sep``."""
        return sep.join(s for s in (t.strip() for t in self.strings()) if s)

    def sum_up(self) -> None:
        """Takes over what the children, which must be summed up already, hold.

        A price never holds white space, so none spans two text nodes.
        """
        for child in reversed(self.children):
            if isinstance(child, str):
                self.prices += len(_PRICE.findall(child))
                continue
            if child.tag not in SKIPPED_TEXT_TAGS:
                self.prices += child.prices
            self.heading = child if child.tag in TITLE_TAGS else child.heading or self.heading
            named = "cat" in child.attrs.get("class", "").lower()
            self.category = child if named else child.category or self.category


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("[document]", {})
        self.stack = [self.root]
        self.text_open = False  # whether more data continues the last text node

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, {k: ("" if v is None else v) for k, v in attrs}))

    def handle_endtag(self, tag):
        self.text_open = False
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        children = self.stack[-1].children
        if self.text_open and children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)
        self.text_open = True

    def handle_comment(self, data):
        self.text_open = False


def parse_html(html: str) -> _Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _category(el: _Node) -> str | None:
    return el.category.text("") or None if el.category else None


def page_candidates(html: str | None) -> dict:
    """Candidate elements of the three rules, with attributes and text."""
    if html is None:
        return {"attrs": [], "rows": [], "cards": []}
    elements = list(parse_html(html).elements())
    for el in reversed(elements):
        el.sum_up()
    attrs, rows, cards = [], [], []
    for el in elements:
        if "data-product" in el.attrs:
            attrs.append({"produto": el.attrs["data-product"].strip(),
                          "loja": el.attrs.get("data-store"),
                          "categoria": _category(el), "text": el.text(" ")})
        if el.tag == "table":
            for tr in el.elements():
                if tr.tag == "tr":
                    cells = [c.text(" ") for c in tr.elements() if c.tag in ("td", "th")]
                    rows.append({"cells": cells})
        if el.tag in CARD_TAGS and el.prices == 1:
            cards.append({"title": el.attrs.get("title"), "data_product": el.attrs.get("data-product"),
                          "heading": el.heading.text("") if el.heading else None,
                          "loja": el.attrs.get("data-store"), "categoria": _category(el),
                          "text": el.text(" ")})
    return {"attrs": attrs, "rows": rows, "cards": cards}


_S = T.StringType()
CANDIDATES = T.StructType([
    T.StructField("attrs", T.ArrayType(T.StructType([
        T.StructField(n, _S) for n in ("produto", "loja", "categoria", "text")]))),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("cells", T.ArrayType(_S))]))),
    T.StructField("cards", T.ArrayType(T.StructType([
        T.StructField(n, _S) for n in ("title", "data_product", "heading", "loja", "categoria",
                                       "text")]))),
])
_A_CANDIDATES = pa.struct([
    ("attrs", pa.list_(pa.struct([(n, pa.string()) for n in ("produto", "loja", "categoria", "text")]))),
    ("rows", pa.list_(pa.struct([("cells", pa.list_(pa.string()))]))),
    ("cards", pa.list_(pa.struct([(n, pa.string()) for n in ("title", "data_product", "heading",
                                                             "loja", "categoria", "text")]))),
])


def _candidate_batches(batches):
    for batch in batches:
        names = [n for n in batch.schema.names if n != "html"]
        html = batch.column("html").to_pylist()
        found = pa.array([page_candidates(h) for h in html], type=_A_CANDIDATES)
        yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [found],
                                         names=names + ["candidates"])


def locate_candidates(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by the page's candidate elements (one pass per partition)."""
    pages = pages.withColumn("html_chars", F.length("html").cast("bigint"))
    keep = [f for f in pages.schema.fields if f.name != "html"]
    return pages.mapInArrow(_candidate_batches,
                            T.StructType(keep + [T.StructField("candidates", CANDIDATES)]))


def _offer(produto, loja, categoria, text) -> F.Column:
    return F.struct(produto.alias("produto"), loja.alias("loja"), categoria.alias("categoria"),
                    extract_price(text).alias("preco"),
                    classify_stock(text).alias("estoque_status"))


def offers_by_rule(candidates: DataFrame) -> DataFrame:
    """Per page, the offer arrays of the three rules and the winning rule."""
    c = F.col("candidates")
    attr_offers = F.transform(
        F.filter(c["attrs"], lambda e: e["produto"] != ""),
        lambda e: _offer(e["produto"], e["loja"], e["categoria"], e["text"]))
    rows = F.transform(c["rows"], lambda r: F.struct(r["cells"].alias("cells"),
                                                     F.array_join(r["cells"], " ").alias("t")))
    table_offers = F.transform(
        F.filter(rows, lambda r: F.size(r["cells"]) > 0),
        lambda r: _offer(F.get(r["cells"], 0), F.get(r["cells"], 1), F.get(r["cells"], 2),
                         r["t"]))
    table_offers = F.filter(table_offers, lambda o: o["preco"].isNotNull())

    def title(e):
        return F.coalesce(F.nullif(e["title"], F.lit("")), F.nullif(e["data_product"], F.lit("")),
                          F.nullif(e["heading"], F.lit("")))

    card_offers = F.transform(
        F.filter(c["cards"], lambda e: title(e).isNotNull()),
        lambda e: _offer(title(e), e["loja"], e["categoria"], e["text"]))
    keep = [n for n in candidates.columns if n != "candidates"]
    out = candidates.select(*keep, attr_offers.alias("attributes"),
                            table_offers.alias("tables"), card_offers.alias("cards"))
    sizes = {s: F.size(s).cast("bigint") for s in STRATEGIES}
    strategy = (F.when(sizes["attributes"] > 0, "attributes").when(sizes["tables"] > 0, "tables")
                .when(sizes["cards"] > 0, "cards").otherwise("rejected"))
    return out.select("*", *[sizes[s].alias(f"n_{s}") for s in STRATEGIES],
                      strategy.alias("strategy"))


def explode_offers(by_rule: DataFrame, column: str) -> DataFrame:
    """One row per offer of one rule's array, with its ordinal within the page."""
    return (by_rule.select("page_id", F.posexplode(column).alias("ordinal", "o"))
            .select("page_id", F.col("ordinal").cast("int").alias("ordinal"), "o.*"))


def winning_offers(by_rule: DataFrame) -> DataFrame:
    """Offers of the winning rule of each page, with the rule's name."""
    chosen = (F.when(F.col("strategy") == "attributes", F.col("attributes"))
              .when(F.col("strategy") == "tables", F.col("tables"))
              .when(F.col("strategy") == "cards", F.col("cards")))
    return (by_rule.where(F.col("strategy") != "rejected")
            .select("page_id", "url", "fetched_at", "strategy",
                    F.posexplode(chosen).alias("ordinal", "o"))
            .select("page_id", "url", "fetched_at", "strategy",
                    F.col("ordinal").cast("int").alias("ordinal"), "o.*"))


def rejected_pages(by_rule: DataFrame) -> DataFrame:
    """Pages with no html or no offer under any rule, kept apart instead of failing a load."""
    return (by_rule.where(F.col("strategy") == "rejected")
            .select("page_id", "url", "fetched_at",
                    F.when(F.col("html_chars").isNull(), "no_html").otherwise("no_offers")
                    .alias("reason"), "html_chars"))


def strategy_yields(by_rule: DataFrame) -> DataFrame:
    offers = (F.when(F.col("strategy") == "attributes", F.col("n_attributes"))
              .when(F.col("strategy") == "tables", F.col("n_tables"))
              .when(F.col("strategy") == "cards", F.col("n_cards")).otherwise(F.lit(0)))
    return by_rule.select("page_id", "n_attributes", "n_tables", "n_cards", "strategy",
                          offers.cast("bigint").alias("offers"))


def extract_offers(pages: DataFrame) -> DataFrame:
    """``offers_by_rule`` straight from a table of ``(page_id, url, fetched_at, html)``."""
    return offers_by_rule(locate_candidates(pages))


ship_by_value(__name__)
