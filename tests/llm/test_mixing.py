"""Mixing targets against repeated sharing of the excess, and the documents that the mix takes."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from tillroll.llm.mixing import mix_sources, mixed_sources


def targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    out, left, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total >= 2 * sizes[s]}
        if not above:
            return out | {s: left * weight[s] / total for s in open_}
        out |= {s: 2.0 * sizes[s] for s in above}
        left -= sum(out[s] for s in above)
        open_ -= above
    return out


def check(rows, near: float | None) -> None:
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    wanted = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - wanted[r.source]) <= 1e-6 * max(1, r.target)
    if near:
        assert all(abs(taken[s] - wanted[s]) <= near * wanted[s] for s in sizes)


def test_documents(spark, sf001, odd):
    for tables in (sf001, odd):
        rows = mixed_sources(spark, tables).collect()
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
        assert {r.doc_id: r.size for r in rows} == {d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in texts.items()}
        check(rows, 0.05)
        assert sorted(rows) == sorted(mixed_sources(spark, tables).collect())


def test_odd_rows(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, None, "empty"), (3, "one " * 99_999, None), (None, "k", "x"), (4, "k k", "y"), (5, "", None)]
    frame = spark.createDataFrame([(*r, 7, "s") for r in rows], "doc_id long, text string, source string, seed int, plan string")
    mixed = mix_sources(frame)
    assert mixed.columns == frame.columns
    counts = Counter(r.doc_id for r in mixed.collect())
    assert set(counts) <= {1, 3, 4, 5, None}
    assert counts[1] % 2 == 0
    assert mix_sources(frame.limit(0)).count() == 0
