"""Source divergence against a direct count of every term in every source."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from tillroll.llm import source_divergence as module
from tillroll.llm.source_divergence import divergence_of_sources, source_divergence


def expected(rows, min_documents: int = 10) -> set[tuple]:
    places, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered))
        places[lang or "", source or ""].update(terms)
        documents[lang or ""].update(terms.keys())
    out = set()
    for lang, found in documents.items():
        kept = sorted((t for t, n in found.items() if n >= min_documents), key=str.encode)
        groups = {source: counts for (of, source), counts in places.items() if of == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        by_source = {source: shares(counts) for source, counts in groups.items()}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in by_source.items():
            pairs = [(sum(apart(p[t], q[t]) for t in kept), other) for other, q in by_source.items() if other != source]
            terms = [(apart(p[t], whole[t]), t) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, items, last in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:last]
                out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_documents(spark, sf0001, odd):
    for tables in (sf0001, odd):
        rows = spark.read.parquet(f"{tables}/documents.parquet").select("lang", "source", "text").collect()
        found = [tuple(r) for r in divergence_of_sources(spark, tables).collect()]
        assert len(found) == len(set(found))
        assert set(found) == expected(rows)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_SHARES", 2)
    rows = [("en", "a", "Tie tie KNOT bow")] * 10 + [("en", "b", "knot bow é,É bow")] * 11
    rows += [("en", "empty", None), (None, None, "alone " * 50_000), ("fr", "a", ""), ("fr", "b", None), ("en", None, "tie")]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n long, share string")
    assert {tuple(r) for r in source_divergence(frame).collect()} == expected(rows)
    assert source_divergence(frame.limit(0)).count() == 0
