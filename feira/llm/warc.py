"""Web archives (WARC) with a two-level capture index.

Every task writes one archive: a compressed record per page, so that any record can be read by
its byte range alone.  Of records with equal payloads one holds the payload and the others refer
to it.  The capture index lists archive, offset and length of each record by URL key (host labels
reversed, then path), sorted and packed into compressed blocks; a sparse directory holds the
first key of each block.  A lookup searches the directory, then one block, then reads the record.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.common import saved, ship_package

#: Captures in one block of the index.
BLOCK_CAPTURES = 3000
#: Gaps in an archive up to this size are read over instead of starting another read.
READ_BYTES = 4 << 20
CAPTURES = "url_key string, page_id bigint, archive string, offset bigint, length bigint"
DIRECTORY = "first_key string, last_key string, file string, offset bigint, length bigint"
RECORDS = "page_id bigint, url string, record_type string, payload binary, payload_bytes bigint, " \
          "payload_digest string, refers_to bigint"


def store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path in it of a location in shared storage."""
    return fs.FileSystem.from_uri(path)


def url_key(url: str | None) -> str:
    """Sorts pages of a host and its subdomains together: ``com,example,www)/path``."""
    scheme, found, rest = (url or "").partition("://")
    host, slash, path = (rest if found else scheme).partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


def record(row: dict, date: str) -> bytes:
    """One compressed WARC record.  A revisit keeps the HTTP header but not the payload."""
    payload = (row["html"] or "").encode()
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" \
           f"Content-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    body = http if revisit else http + payload
    url = (row["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Page-ID": row["page_id"],
        "WARC-Refers-To-Page": row["refers_to"],
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(body),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n") + packer.flush()


def parse(data: bytes) -> dict:
    """A compressed record as a row of ``RECORDS``; a payload is digested anew."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    said = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    revisit = fields["WARC-Type"] == "revisit"
    page, of = fields.get("WARC-Page-ID"), fields.get("WARC-Refers-To-Page")
    return {
        "page_id": page and int(page), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "payload": None if revisit else payload,
        "payload_bytes": int(said["Content-Length"]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
        else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "refers_to": of and int(of),
    }


def _schema(spec: str) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, spec.split(","))])


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, date: str | None = None) -> None:
    """Archives ``pages`` (page_id, url, html) under the new folder ``path`` and indexes them.

    Of equal payloads of at least ``least_bytes``, the page with the largest id holds the payload
    and the others are revisits; rows that repeat that id hold it too, as does every row of a
    group without ids.  NULL pages have an empty payload, NULL URLs an empty one.  A task that is
    run again writes another file, and only files of finished tasks are in the index.
    """
    ship_package(pages.sparkSession)
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    store(path)[0].create_dir(store(path)[1])
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    large = F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes
    shared = saved(rows.where(large).groupBy(F.col("digest").alias("of"))
                   .agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "equal_payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    marked = rows.join(shared, F.col("digest") == F.col("of"), "left") \
        .select("page_id", "url", "html", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = store(path)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            captures = []
            for row in batch.to_pylist():
                data = record(row, date)
                out = out or system.open_output_stream(f"{folder}/{name}", compression=None)
                out.write(data)
                captures.append({"url_key": url_key(row["url"]), "page_id": row["page_id"],
                                 "archive": name, "offset": offset, "length": len(data)})
                offset += len(data)
            yield pa.RecordBatch.from_pylist(captures, _schema(CAPTURES))
        if out:
            out.close()

    captures = saved(marked.mapInArrow(write, CAPTURES), "captures")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = store(path)
        name, offset, out, waiting = f"{uuid.uuid4().hex}.cdx.gz", 0, None, []

        def block() -> dict:
            nonlocal offset, out
            lines, waiting[:] = waiting[:BLOCK_CAPTURES], waiting[BLOCK_CAPTURES:]
            data = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            out = out or system.open_output_stream(f"{folder}/{name}", compression=None)
            out.write(data)
            offset += len(data)
            return {"first_key": lines[0][0], "last_key": lines[-1][0], "file": name,
                    "offset": offset - len(data), "length": len(data)}

        for batch in batches:
            waiting += zip(*batch.to_pydict().values())
            blocks = [block() for _ in range(len(waiting) // BLOCK_CAPTURES)]
            yield pa.RecordBatch.from_pylist(blocks, _schema(DIRECTORY))
        if waiting:
            yield pa.RecordBatch.from_pylist([block()], _schema(DIRECTORY))
        if out:
            out.close()

    captures.repartitionByRange("url_key", "page_id", "archive", "offset") \
        .sortWithinPartitions("url_key", "page_id", "archive", "offset") \
        .mapInArrow(pack, DIRECTORY).write.parquet(f"{path}/directory")


def _read(system: fs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with system.open_input_file(path) as file:
        return file.read_at(length, offset)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every indexed record under ``path``, read back from the archives."""
    ship_package(spark)

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = store(path)
        for batch in batches:
            for block in batch.to_pylist():
                data = _read(system, f"{folder}/{block['file']}", block["offset"], block["length"])
                lines = [json.loads(x) for x in zlib.decompress(data).splitlines()]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(_schema(CAPTURES).names, x)) for x in lines], _schema(CAPTURES))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = store(path)
        name, file, start, data = None, None, 0, b""
        for batch in batches:
            found, size = [], 0
            for _, _, archive, offset, length in zip(*batch.to_pydict().values()):
                if archive != name:
                    name, file, start, data = archive, system.open_input_file(f"{folder}/{archive}"), 0, b""
                if offset < start or offset + length > start + len(data):
                    start, data = offset, file.read_at(max(length, READ_BYTES), offset)
                found.append(parse(data[offset - start:offset - start + length]))
                size += found[-1]["payload_bytes"]
                if size > READ_BYTES:
                    yield pa.RecordBatch.from_pylist(found, _schema(RECORDS))
                    found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, _schema(RECORDS))

    blocks = spark.read.schema(DIRECTORY).parquet(f"{path}/directory")
    stretch = F.floor(F.col("offset") / (8 * READ_BYTES))
    # A stated number: by the size of these short rows, Spark would merge all reading into one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return blocks.mapInArrow(captures, CAPTURES).withColumn("stretch", stretch) \
        .repartition(tasks, "archive", "stretch").sortWithinPartitions("archive", "offset").drop("stretch") \
        .mapInArrow(records, RECORDS)


class CaptureIndex:
    """Looks up single URLs: binary search in the sparse directory, then in one block."""

    def __init__(self, spark: SparkSession, path: str):
        self.system, self.folder = store(path)
        # One row for thousands of captures.
        self.blocks = spark.read.schema(DIRECTORY).parquet(f"{path}/directory") \
            .orderBy("first_key", "last_key").collect()
        self.last_keys = [block["last_key"] for block in self.blocks]

    def find(self, url: str) -> list[dict]:
        """All records of a URL, by page id; none if it was never captured."""
        key, found = url_key(url), []
        for block in self.blocks[bisect.bisect_left(self.last_keys, key):]:
            if block["first_key"] > key:
                break
            lines = [json.loads(x) for x in zlib.decompress(_read(
                self.system, f"{self.folder}/{block['file']}", block["offset"], block["length"])).splitlines()]
            at = bisect.bisect_left(lines, key, key=lambda line: line[0])
            while at < len(lines) and lines[at][0] == key:
                _, _, archive, offset, length = lines[at]
                found.append(parse(_read(self.system, f"{self.folder}/{archive}", offset, length)))
                at += 1
        return found
