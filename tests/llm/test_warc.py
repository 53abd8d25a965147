import base64
import gzip
import hashlib
from pathlib import Path

from feira.llm import warc

PAGES = [(1, "http://a.example/x", "same"), (2, "http://a.example/y", "same"), (3, "http://www.a.example/x", "same"),
         (4, "http://b.example/", None), (5, None, ""), (6, "http://b.example/\r\nX: y", "caf\u00e9 \r\n\r\n" * 2000),
         (7, "http://a.example/x", "newer"), (None, "http://c.example/", "no id"), (9, "http://d.example/", "twice"),
         (9, "http://d.example/", "twice")]


def test_round_trip_and_lookup(spark, tmp_path):
    path = f"file://{tmp_path}/archive"
    warc.write_archive(spark.createDataFrame(PAGES, "page_id bigint, url string, html string").repartition(3), path)
    found = warc.read_archive(spark, path).collect()
    assert sorted(str(r.page_id) for r in found) == sorted(str(p[0]) for p in PAGES)
    pages = {p[0]: (p[2] or "").encode() for p in PAGES}
    for row in found:
        payload = pages[row.page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.refers_to == {1: 3, 2: 3, 4: 5}.get(row.page_id)
        assert row.payload == (None if row.record_type == "revisit" else payload)
    index = warc.CaptureIndex(spark, path)
    assert [r["page_id"] for r in index.find("http://a.example/x")] == [1, 7]
    assert index.find("http://a.example/none") == []
    files = [gzip.decompress(f.read_bytes()) for f in Path(tmp_path, "archive").glob("*.warc.gz")]
    assert sum(f.count(b"WARC/1.1\r\n") for f in files) == len(PAGES)


def test_small_payloads_can_stay_whole_and_no_pages(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/whole", least_bytes=100)
    assert {r.record_type for r in warc.read_archive(spark, f"{tmp_path}/whole").collect()} == {"response"}
    warc.write_archive(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_archive(spark, f"{tmp_path}/none").count() == 0
