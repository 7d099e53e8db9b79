"""Archive round trips against the pages they were made from."""

from __future__ import annotations

import hashlib

from tillroll.llm.web_archives import archived_pages, read_archives, transactions, write_archives


def expected(pages: dict) -> dict:
    bodies = {page_id: (html or "").encode() for page_id, html in pages.items()}
    original = {body: max(p for p, b in bodies.items() if b == body) for body in set(bodies.values()) if len(body) >= 1000}
    out = {}
    for page_id, body in bodies.items():
        first = original.get(body, page_id)
        out[page_id] = (len(body), hashlib.sha1(body).hexdigest(), "response" if first == page_id else "revisit", None if first == page_id else first)
    return out


def test_pages(spark, sf001, odd):
    for tables in (sf001, odd):
        pages = {r.page_id: r.html for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
        rows = archived_pages(spark, tables).collect()
        assert len(rows) == len(pages)
        assert {r.page_id: tuple(r)[1:] for r in rows} == expected(pages)


def test_odd_rows(spark, tmp_path):
    pages = {1: None, 2: "", 3: "é" * 500, 4: "é" * 500, 5: "é" * 500, 6: "a" * 999, 7: "a" * 999, 8: "WARC/1.1\r\n\r\n" * 90_000}
    rows = [(k, None if k == 1 else f"http://example.com/{k}\r\nX: y", html, "x", 2) for k, html in pages.items()]
    frame = spark.createDataFrame([*rows, rows[0], rows[2]], "page_id long, url string, html string, digest string, original int")
    found = transactions(read_archives(write_archives(frame, f"file://{tmp_path}/a"))).collect()
    assert {r.metadata.page_id: (r.metadata.payload_bytes, r.answer.digest, r.answer.type, r.refers_to) for r in found} == expected(pages)
    assert len(found) == len(pages)
    for r in found:
        if r.answer.type == "response":
            assert r.answer.content.decode() == (pages[r.metadata.page_id] or "")
        assert r.request.uri == (None if r.metadata.page_id == 1 else f"http://example.com/{r.metadata.page_id}%0D%0AX: y")
    assert transactions(read_archives(write_archives(frame.limit(0), f"file://{tmp_path}/b"))).count() == 0


def test_pages_without_an_id_are_told_apart_by_url(spark, tmp_path):
    rows = [(None, "http://example.com/a", None), (None, "http://example.com/b", None), (None, "http://example.com/b", "x" * 2000), (7, "http://example.com/b", "x" * 2000)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = transactions(read_archives(write_archives(frame, f"file://{tmp_path}/a"))).collect()
    assert sorted((r.metadata.page_id or 0, r.request.uri, r.metadata.payload_bytes) for r in found) == sorted((p or 0, url, len(html or "")) for p, url, html in rows)
