"""Archives written and read back through the index; the pages are made up for the test."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from elrwatch.llm import web_archive


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 7)
    rows = [(i, f"http://h{i % 9}.example.com/{i % 40}?q={i % 3}#x", f"<p>é {i % 60}\r\n\r\n</p>") for i in range(200)]
    rows += [(1000 + i, "http://hot.org/", "same") for i in range(90)]
    rows += [(300, None, None), (301, "", ""), (302, "a b\nc", "x" * 300000), (303, "http://x.org", "only once"), (None, "u", "null id")]
    pages = spark.createDataFrame([(*row, "x", 1) for row in rows], "page_id long, url string, html string, key string, first int")
    archive = web_archive.write_archive(pages.repartition(5), f"file://{tmp_path}/archive")
    keys = pages.select(web_archive.url_key(F.col("url")).alias("key"))
    got = web_archive.look_up(archive, keys).collect()
    assert len(got) == len(rows)
    smallest = {}
    for page_id, _, html in rows:
        smallest[html or ""] = min(smallest.get(html or "", page_id), page_id) if page_id is not None else None
    own = {row.page_id: row for row in got}
    for page_id, _, html in rows:
        payload, row = (html or "").encode(), own[page_id]
        first = smallest[html or ""]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), web_archive.payload_digest(payload))
        assert (row.record_type, row.refers_to) == (("response", None) if first == page_id else ("revisit", first))
        assert row.payload == (payload if first == page_id else None)
    one = web_archive.look_up(archive, spark.createDataFrame([("org,hot)/",), ("org,none)/",)], "key string"))
    assert one.count() == 90
    # Each archive is a plain sequence of gzip members.
    files = [f for f in os.listdir(tmp_path / "archive") if f.endswith(".warc.gz")]
    text = b"".join(gzip.open(tmp_path / "archive" / f).read() for f in files)
    assert text.count(b"WARC/1.1\r\n") == len(rows)


def test_small_payloads_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "tiny"), (2, "v", "tiny")], "page_id long, url string, html string")
    keys = pages.select(web_archive.url_key(F.col("url")).alias("key"))
    archive = web_archive.write_archive(pages, str(tmp_path / "small"), least_bytes=5)
    assert {row.record_type for row in web_archive.look_up(archive, keys).collect()} == {"response"}
    archive = web_archive.write_archive(pages.limit(0), str(tmp_path / "none"))
    assert web_archive.look_up(archive, keys).count() == 0
