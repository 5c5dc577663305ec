"""Archived pages must come back byte for byte, with each payload stored once."""

import base64
import hashlib

from strata.llm.web_archive import header_field, read_archive, write_archive

ROWS = [(1, "http://a", "<p>é</p>", 0), (2, "http://b", None, 0), (3, None, "<p>é</p>", 0), (4, "http://d", "", 0),
        (4, "http://d", "", 0), (None, "http://e", "<p>é</p>", 0), (5, "http://f", "x" * 300_000, 0)]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string, digest int")
    write_archive(pages, str(tmp_path))
    got = read_archive(spark, str(tmp_path)).collect()
    assert len(got) == len(ROWS) and spark.read.parquet(f"{tmp_path}/payloads").count() == 3
    html = {i: h for i, _, h, _ in ROWS}
    for r in got:
        body = (html[r.page_id] or "").encode()
        assert bytes(r.payload) == body and r.intact and r.payload_bytes == len(body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        head, http, rest = bytes(r.record).split(b"\r\n\r\n", 2)
        revisit = r.page_id in (3, 4, None)
        assert (b"WARC-Type: revisit" in head) == revisit
        assert rest == (b"" if revisit else body) + b"\r\n\r\n"
        assert f"Content-Length: {len(http) + 4 + (0 if revisit else len(body))}".encode() in head
    assert b"WARC-Refers-To: <urn:page:1>" in next(bytes(r.record) for r in got if r.page_id == 3)


def test_urls_end_no_header_line(spark, tmp_path):
    # The URL is made up; it tries to add a field of its own.
    url = "http://a/é\r\nWARC-Refers-To: <urn:page:99>\t\x7f"
    write_archive(spark.createDataFrame([(1, url, "x")], "page_id long, url string, html string"), str(tmp_path))
    got = read_archive(spark, str(tmp_path)).select(header_field("WARC-Refers-To"), header_field("WARC-Target-URI")).first()
    assert tuple(got) == (None, "http://a/é%0D%0AWARC-Refers-To: <urn:page:99>%09%7F")


def test_no_pages(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == 0
