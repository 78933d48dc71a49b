"""Archives: records read back through the index, revisits, and lookups of single URLs."""

import gzip
import hashlib
import os

import pytest

from clickweave.llm import warc
from clickweave.session import scratch_path

DATE = "2026-01-01T00:00:00Z"
# Made-up pages, some with broken URLs.
PAGES = [
    (1, "https://b.example.com/x?q=1", "<p>" + "é" * 600), (2, "http://a.example.com", "<p>" + "é" * 600),
    (3, "http://a.example.com", "short"), (4, "http://a.example.com", "short"), (5, None, None), (6, "http://[bad\nurl", ""),
    (7, "http://a.example.com/" + "long" * 200, "\r\n\r\nWARC/1.1\r\n"), (None, "http://a.example.com/n", "<p>" + "é" * 600),
    (2, "http://a.example.com", "<p>" + "é" * 600),
]


@pytest.fixture
def archive(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 2)
    pages = spark.createDataFrame([(*p, "x", 1) for p in PAGES], "page_id long, url string, html string, digest string, n int")
    return pages, warc.write_archive(pages, scratch_path(spark, "archive"), DATE)


def test_every_page_is_read_back(archive):
    pages, stored = archive
    got = sorted((str(r.page_id), r.record_type, r.payload and r.payload.decode(), r.payload_bytes, r.payload_digest, r.refers_to)
                 for r in warc.read_captures(stored, pages).collect())
    expected = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        copy = len(data) >= 1000 and page_id != 2
        expected.append((str(page_id), "revisit" if copy else "response", None if copy else (html or ""), len(data),
                         hashlib.sha1(data).hexdigest(), 2 if copy else None))
    assert [(a, b, c or "", *r) for a, b, c, *r in got] == [(a, b, c or "", *r) for a, b, c, *r in sorted(expected, key=str)]


def test_single_urls_and_unknown_ones(spark, archive):
    urls = spark.createDataFrame([("http://A.example.com/",), ("http://a.example.com",), ("http://nowhere.example",)], "url string")
    assert warc.open_archive(archive[1].path) == archive[1]
    assert sorted(r.page_id for r in warc.read_captures(archive[1], urls).collect()) == [2, 2, 3, 4]


def test_files_are_plain_gzip(archive):
    folder = archive[1].path.removeprefix("file:")
    text = b"".join(gzip.open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".warc.gz"))
    assert text.count(b"WARC-Record-ID") == len(PAGES)


def test_an_empty_table(spark, archive):
    none = archive[0].limit(0)
    assert warc.read_captures(warc.write_archive(none, scratch_path(spark, "archive"), DATE), archive[0]).count() == 0
    assert warc.read_captures(archive[1], none).count() == 0


def test_keys_sort_by_reversed_host():
    assert warc.url_key("HTTPS://www.Example.com:81/A?b=C") == "com,example,www:81)/a?b=c"
    assert warc.url_key(None) == ")/"
