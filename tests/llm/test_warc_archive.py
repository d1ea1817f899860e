"""Web archives by a round trip of their records."""

import hashlib
import os

import pytest

from clickcredit.llm.warc_archive import read_archive, write_archive

LONG = "<p>é</p>" * 20
PAGES = [(5, "http://a/", LONG), (3, "http://b/\r\nX: y", LONG), (9, None, LONG), (4, "u", "short"), (6, "v", "short"), (7, "w", None), (8, "w", ""), (1, "z", "x\r\n\r\n" * 9000)]


def test_records_come_back(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "warc-a")
    write_archive(spark.createDataFrame(PAGES, "page_id int, url string, html string"), folder, "2024-01-01T00:00:00Z")
    got = {r.page_id: r for r in read_archive(spark, folder).collect()}
    assert sorted(got) == sorted(p[0] for p in PAGES)
    for page, url, html in PAGES:
        payload, r = (html or "").encode(), got[page]
        revisit = html == LONG and page != 3
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest, bytes(r.payload)) == (len(payload), hashlib.sha256(payload).hexdigest(), payload)
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:] if b": " in line)
        size = int(fields[b"Content-Length"])
        assert block[size:] == b"\r\n\r\n" and block[:size].partition(b"\r\n\r\n")[2] == (b"" if revisit else payload)
        assert r.url == (url or "").replace("\r", "%0D").replace("\n", "%0A")
    assert spark.read.parquet(os.path.join(folder, "payloads")).count() == 4


def test_pages_without_an_id_are_archived(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "warc-d")
    pages = [(None, "http://a/", LONG), (None, "http://b/", LONG), (2, "http://c/", LONG), (None, None, "only here")]
    write_archive(spark.createDataFrame(pages, "page_id int, url string, html string"), folder, "2024-01-01T00:00:00Z")
    got = read_archive(spark, folder).collect()
    assert {(r.page_id, r.url, bytes(r.payload).decode()) for r in got} == {(i, u or "", h) for i, u, h in pages}
    assert len(got) == 4 and {r.record_type for r in got} == {"response"}
    assert len({bytes(r.record).split(b"WARC-Record-ID: ")[1].split(b"\r\n")[0] for r in got}) == 4


def test_empty_and_damaged_archives(spark, scratch_dir):
    pages = spark.createDataFrame(PAGES, "page_id int, url string, html string")
    write_archive(pages.limit(0), os.path.join(scratch_dir, "warc-b"), "2024-01-01T00:00:00Z")
    assert read_archive(spark, os.path.join(scratch_dir, "warc-b")).count() == 0
    folder = os.path.join(scratch_dir, "warc-c")
    write_archive(pages.where("page_id = 4"), folder, "2024-01-01T00:00:00Z")
    stored = spark.read.parquet(os.path.join(folder, "payloads"))
    damaged = stored.selectExpr("digest", "CAST('other' AS binary) AS payload").collect()
    spark.createDataFrame(damaged, stored.schema).write.mode("overwrite").parquet(os.path.join(folder, "payloads"))
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, folder).collect()
