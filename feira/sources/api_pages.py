"""Landing sales API replies as raw order rows.

Input is a table of fetched replies ``(page_id, run_id, page, fetched_at, http_status, body)``.
A reply counts when it is a 200 whose body is a JSON object holding a ``data`` array; for each
``(run_id, page)`` only the latest counting fetch is used, so refetches add nothing.  Each JSON
object in ``data`` becomes one order row with the eight declared fields; everything else is
dropped.

Decoding keeps the literal text of JSON numbers (``151.30`` stays ``"151.30"``, ``12345678.9``
does not turn into ``1.23456789E7``), which Spark's JSON readers do not promise.  That one step
runs as an Arrow-batched Python function over whole partitions; selection, typing and counting
are Spark expressions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from feira._workers import ship_by_value
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.operators.dedup import dedup_latest
from feira.schemas import ORDER_FIELDS

INTEGER_FIELDS = ["pedido_id", "cliente_id", "produto_id", "quantidade"]
STRING_FIELDS = ["status", "data_pedido", "updated_at"]

# One decoded JSON value: its type family and its JSON text (strings unquoted).
VALUE = T.StructType([T.StructField("family", T.StringType()),
                      T.StructField("text", T.StringType())])
ORDER = T.StructType([T.StructField(f, VALUE) for f in ORDER_FIELDS])
DECODED = T.StructType([
    T.StructField("is_data_page", T.BooleanType()),
    T.StructField("total_records", VALUE),
    T.StructField("orders", T.ArrayType(ORDER)),
    T.StructField("non_objects", T.LongType()),
])

_A_VALUE = pa.struct([("family", pa.string()), ("text", pa.string())])
_A_DECODED = pa.struct([
    ("is_data_page", pa.bool_()),
    ("total_records", _A_VALUE),
    ("orders", pa.list_(pa.struct([(f, _A_VALUE) for f in ORDER_FIELDS]))),
    ("non_objects", pa.int64()),
])


class _JsonInt(str):
    """A JSON integer, kept as its literal text."""


class _JsonNumber(str):
    """A JSON number with a fraction or exponent, kept as its literal text."""


def _describe(value) -> dict:
    if value is None:
        return {"family": "null", "text": "null"}
    if isinstance(value, _JsonInt):
        return {"family": "integer", "text": str(value)}
    if isinstance(value, _JsonNumber):
        return {"family": "number", "text": str(value)}
    if isinstance(value, bool):
        return {"family": "boolean", "text": "true" if value else "false"}
    if isinstance(value, str):
        return {"family": "string", "text": _valid_text(value)}
    family = "object" if isinstance(value, dict) else "array"
    return {"family": family, "text": _valid_text(json.dumps(value, ensure_ascii=False))}


def _valid_text(text: str) -> str:
    """The text with halves of broken surrogate pairs replaced, so that it can be encoded."""
    return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def read_body(body: str | None) -> dict | None:
    """The JSON object of a reply body if it holds a ``data`` array, else None."""
    try:
        doc = json.loads(body or "", parse_int=_JsonInt, parse_float=_JsonNumber,
                         parse_constant=_JsonNumber)
    except (ValueError, RecursionError):
        return None
    return doc if isinstance(doc, dict) and isinstance(doc.get("data"), list) else None


def decode_body(body: str | None) -> dict:
    """Decode one reply body into its orders, keeping literal number text.

    A body that is no JSON, or nested too deeply to read, is no data page.
    """
    doc = read_body(body)
    if doc is None:
        return {"is_data_page": False, "total_records": None, "orders": [], "non_objects": 0}
    orders, non_objects = [], 0
    for element in doc["data"]:
        if isinstance(element, dict):
            orders.append({f: (_describe(element[f]) if f in element else None)
                           for f in ORDER_FIELDS})
        else:
            non_objects += 1
    total = _describe(doc["total_records"]) if "total_records" in doc else None
    return {"is_data_page": True, "total_records": total, "orders": orders,
            "non_objects": non_objects}


#: Text decoded at once, in bytes; Python objects take many times the room of their JSON.
PIECE_BYTES = 1 << 20


def _pieces(batches):
    """Batches cut to about PIECE_BYTES of bodies each; a longer body starts a new piece."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("body")), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype="int64") // PIECE_BYTES
        starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)


def _decode_batches(batches):
    for batch in _pieces(batches):
        bodies = batch.column("body").to_pylist()
        decoded = pa.array([decode_body(b) for b in bodies], type=_A_DECODED)
        names = [n for n in batch.schema.names if n != "body"]
        yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [decoded], names=names + ["decoded"])


def decode_pages(pages: DataFrame) -> DataFrame:
    """Replies with a ``decoded`` struct in place of their body (one pass, no shuffle).

    Replies that were decoded before are returned as they are, so every function here takes both.
    """
    if "decoded" in pages.columns:
        return pages
    schema = T.StructType([f for f in pages.schema.fields if f.name != "body"] + [T.StructField("decoded", DECODED)])
    return pages.mapInArrow(_decode_batches, schema)


def counting_pages(pages: DataFrame) -> DataFrame:
    """Decoded 200 replies with a data array: the latest fetch per (run_id, page)."""
    decoded = decode_pages(pages)
    ok = decoded.where((F.col("http_status") == 200) & F.col("decoded.is_data_page"))
    return dedup_latest(ok, ["run_id", "page"], ["fetched_at", "page_id"])


def _field(order: str, name: str) -> F.Column:
    return F.col(f"{order}.{name}")


def order_columns(order: str = "o") -> list[F.Column]:
    """Typed order fields from a decoded order struct."""
    cols = []
    for f in ORDER_FIELDS:
        fam, text = _field(order, f"{f}.family"), _field(order, f"{f}.text")
        if f in INTEGER_FIELDS:
            c = F.when(fam == "integer", text.try_cast("bigint"))
        elif f in STRING_FIELDS:
            c = F.when(fam == "string", text)
        else:
            c = F.when(fam.isin("string", "integer", "number"), text)
        cols.append(c.alias(f))
    return cols


def flatten_api_pages(pages: DataFrame) -> DataFrame:
    """One raw order row per JSON object in the counting pages, stamped from the reply."""
    kept = counting_pages(pages)
    orders = kept.select("run_id", "fetched_at", F.explode("decoded.orders").alias("o"))
    return orders.select(*order_columns("o"),
                         F.to_date("fetched_at").alias("_ingestion_date"),
                         F.col("run_id").alias("_ingestion_run_id"))


def api_page_metrics(pages: DataFrame, fields: Sequence[str] = ("cliente_id", "produto_id")) -> DataFrame:
    """Per fetch run: pages read, orders, reported total, and NULL or missing values of ``fields``."""
    first = pages.groupBy("run_id").agg(F.to_date(F.min("fetched_at")).alias("ingestion_date"))

    def nulls(field: str) -> F.Column:
        return F.size(F.filter("decoded.orders", lambda o: F.coalesce(o[field]["family"], F.lit("null")) == "null"))

    total = F.col("decoded.total_records")
    agg = counting_pages(pages).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages_read"), F.sum(F.size("decoded.orders")).alias("rows_loaded"),
        F.max_by(F.when(total["family"] == "integer", total["text"].try_cast("bigint")), F.col("page")).alias("total_records"),
        *[F.sum(nulls(f)).alias(f"null_{f}") for f in fields])

    def or_zero(column: str) -> F.Column:
        return F.coalesce(column, F.lit(0).cast("bigint")).alias(column)

    return first.join(agg, "run_id", "left").select(
        F.lit("paginas_api").alias("table_name"), "run_id", "ingestion_date", or_zero("rows_loaded"),
        or_zero("pages_read"), "total_records", *[or_zero(f"null_{f}") for f in fields])


def _continued_batches(batches):
    for batch in _pieces(batches):
        found = [read_body(b) for b in batch.column("body").to_pylist()]
        more = pa.array([None if doc is None else doc.get("has_next") is True for doc in found], pa.bool_())
        names = [n for n in batch.schema.names if n != "body"]
        yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [more], names=names + ["has_next"])


#: Pages among which gaps are searched at once; longer runs are searched in parallel pieces.
PAGES_PER_PIECE = 100_000


def page_gaps(pages: DataFrame, pages_per_piece: int = PAGES_PER_PIECE) -> DataFrame:
    """Per fetch run, the unbroken ranges of pages of which no reply counts.

    A run ends with its greatest page that got any reply, or one later if that page says that more
    follow.  The failed replies of a range are counted, and the latest of them is dated.

    Replies are reduced to one row per page first.  A range is all that lies between two pages that
    count, so pages without any reply are never listed.
    """
    read = pages.where("page >= 1").select("run_id", F.col("page").cast("bigint").alias("page"), "page_id",
                                           "fetched_at", "http_status", "body")
    replies = read.mapInArrow(_continued_batches, T.StructType(
        [f for f in read.schema.fields if f.name != "body"] + [T.StructField("has_next", T.BooleanType())]))
    counts = (F.col("http_status") == 200) & F.col("has_next").isNotNull()
    per_page = replies.groupBy("run_id", "page").agg(
        F.coalesce(F.bool_or(counts), F.lit(False)).alias("landed"), F.count(F.lit(1)).alias("replies"),
        F.max("fetched_at").alias("last_at"),
        F.max(F.when(counts, F.struct("fetched_at", "page_id", "has_next")))["has_next"].alias("has_next"))
    ends = per_page.groupBy("run_id").agg(F.max(F.struct("page", "has_next")).alias("last")).select(
        "run_id", (F.col("last.page") + F.when(F.col("last.has_next"), 2).otherwise(1)).alias("page"),
        F.lit(True).alias("landed"))
    marks = per_page.select("run_id", "page", "landed", "replies", "last_at") \
        .unionByName(ends, allowMissingColumns=True) \
        .withColumn("piece", F.floor(F.col("page") / pages_per_piece))

    landed = F.when(F.col("landed"), F.col("page"))
    earlier = Window.partitionBy("run_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = marks.groupBy("run_id", "piece").agg(F.max(landed).alias("top")) \
        .select("run_id", "piece", F.coalesce(F.max("top").over(earlier), F.lit(0)).alias("start"))
    before = Window.partitionBy("run_id", "piece").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    placed = marks.withColumn("before", F.max(landed).over(before)).join(pieces, ["run_id", "piece"]) \
        .withColumn("after", F.coalesce("before", "start"))
    failed = ~F.col("landed")
    return placed.groupBy("run_id", "after").agg(
        F.max(landed).alias("next"), F.sum(F.when(failed, F.col("replies"))).alias("failed"),
        F.max(F.when(failed, F.col("last_at"))).alias("last_reply_at")) \
        .where("next > after + 1").select(
            "run_id", (F.col("after") + 1).alias("from_page"), (F.col("next") - 1).alias("to_page"),
            (F.col("next") - F.col("after") - 1).alias("pages"),
            F.coalesce("failed", F.lit(0)).alias("failed_replies"), "last_reply_at")


def lost_orders(pages: DataFrame) -> DataFrame:
    """Orders that the fetches of a day missed although those of an earlier and a later day held them.

    A day is that of a run's first reply.  Each order's days are taken in order, and only the days
    between two neighbours are listed; the list of all days is one short row.
    """
    runs = pages.groupBy(F.col("run_id").alias("_run")).agg(F.to_date(F.min("fetched_at")).alias("dia"))
    days = runs.agg(F.sort_array(F.collect_set("dia")).alias("_days"))
    order = F.col("o.pedido_id")
    held = (counting_pages(pages).select("run_id", F.explode("decoded.orders").alias("o"))
            .select("run_id", F.when(order["family"] == "integer", order["text"].try_cast("bigint")).alias("pedido_id"))
            .where("pedido_id is not null").distinct()
            .join(runs, F.col("run_id") == F.col("_run")).select("dia", "pedido_id").distinct())
    before = F.lag("dia").over(Window.partitionBy("pedido_id").orderBy("dia"))
    between = F.filter("_days", lambda day: (day > F.col("visto_antes")) & (day < F.col("visto_depois")))
    return (held.select("pedido_id", before.alias("visto_antes"), F.col("dia").alias("visto_depois"))
            .where("datediff(visto_depois, visto_antes) > 1").join(F.broadcast(days))
            .select(F.explode(between).alias("dia"), "pedido_id", "visto_antes", "visto_depois"))


def _json_string(text: F.Column) -> F.Column:
    """JSON text of a string value, quotes and escapes included."""
    return F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]\z", 1)


def field_type_profile(pages: DataFrame, fields=ORDER_FIELDS) -> DataFrame:
    """Per order field and JSON type family: objects, a sample and a mixed-types flag.

    Every object of every parseable page counts, repeats included; a missing field is 'null'.
    """
    decoded = decode_pages(pages).where(F.col("decoded.is_data_page"))
    orders = decoded.select(F.explode("decoded.orders").alias("o"))
    long_form = orders.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"),
                 F.coalesce(F.col(f"o.{f}.family"), F.lit("null")).alias("type_family"),
                 F.when(F.col(f"o.{f}.family") == "string", _json_string(F.col(f"o.{f}.text")))
                 .otherwise(F.coalesce(F.col(f"o.{f}.text"), F.lit("null"))).alias("sample"))
        for f in fields])).alias("v")).select("v.*")
    per_family = long_form.groupBy("field", "type_family").agg(
        F.count(F.lit(1)).alias("n"), F.min("sample").alias("sample"))
    w = Window.partitionBy("field")
    return per_family.select("field", "type_family", "n",
                             (F.count(F.lit(1)).over(w) > 1).alias("mixed"), "sample")


ship_by_value(__name__)
