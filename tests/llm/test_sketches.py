"""Sketch differences against set differences, and fingerprints of whole tables against plain Python."""

from __future__ import annotations

import hashlib
import random

from tillroll.llm.sketches import Sketch, compare_with_edits, differing_digests, document_fingerprints, likeness, paragraph_digests


def test_peeling_recovers_every_difference():
    rng = random.Random(5)
    for shared, extra_a, extra_b in [(0, 0, 0), (500, 0, 0), (500, 3, 2), (20, 40, 1), (0, 3000, 2500)]:
        common = {rng.getrandbits(64) for _ in range(shared)}
        a = frozenset(common | {rng.getrandbits(64) for _ in range(extra_a)})
        b = frozenset(common | {rng.getrandbits(64) for _ in range(extra_b)})
        assert differing_digests(a, b, (Sketch(a), Sketch(b))) == (a - b, b - a)
        assert likeness(a, b, (Sketch(a), Sketch(b))) == (len(a & b) / len(a | b) if a | b else 1.0)


def expected(rows: list[tuple]) -> list[tuple]:
    rows = sorted(((d, t or "") for d, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    out = []
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        cut = len(text) // 2
        edited = text[: len(text) - cut] + following[:cut]
        a = paragraph_digests(text)
        near = [len(a & b) / len(a | b) if a | b else 1.0 for b in map(paragraph_digests, (edited, following))]
        out.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), *near))
    return out


def by_text(rows) -> list:
    return sorted(rows, key=str)


def test_documents(spark, sf0001, odd):
    for tables in (sf0001, odd):
        rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
        found = document_fingerprints(spark, tables).collect()
        assert by_text((r.doc_id, r.n_chars, r.edited_sha256, r.near_edited, r.near_next) for r in found) == by_text(expected(rows))
        texts, prints = dict(rows), {}
        for r in found:
            assert prints.setdefault(texts[r.doc_id] or "", r.fingerprint) == r.fingerprint


def test_odd_rows(spark):
    rows = [(3, None), (3, None), (None, "x. y"), (None, "a"), (9, "One. Two.\nThree " * 30_000), (1, "é ß\n\nß é"), (2, "")]
    for some in (rows, rows[:1], rows[5:6], []):
        frame = spark.createDataFrame([(*r, 1, "z") for r in some], "doc_id long, text string, part int, own string")
        found = [(r.doc_id, r.n_chars, hashlib.sha256(r.edited.encode()).hexdigest(), r.near_edited, r.near_next) for r in compare_with_edits(frame).collect()]
        assert by_text(found) == by_text(expected(some))
