"""Collocations against a count of every phrase of every text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from tillroll.llm import collocations as module
from tillroll.llm.collocations import collocations, document_collocations


def expected(rows, min_count: int = 100, top: int = 2000) -> list[tuple]:
    found, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        n = sizes[lang]
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = {p[i : i + k] for p in candidates for k in range(2, len(p)) for i in range(len(p) - k + 1) if candidates[p] >= counts[p[i : i + k]]}
        scored = []
        for phrase, a in candidates.items():
            cuts = [(1000 * a * n // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if phrase not in inside:
                scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_documents(spark, sf001, odd):
    for tables in (sf001, odd):
        rows = spark.read.parquet(f"{tables}/documents.parquet").select("lang", "text").collect()
        found = sorted(map(tuple, document_collocations(spark, tables).collect()))
        assert found and found == expected(rows)


def test_odd_rows_and_shared_slots(spark, monkeypatch):
    # So few slots that most phrases share theirs with others.
    monkeypatch.setattr(module, "SLOTS", 64)
    rows = [("en", "One two three four five six. one TWO\tthree, two three! one\x00 two"), (None, "la la la la la la"), ("fr", None), ("fr", ""), ("fr", "... ?"), (None, "É é. É é")]
    rows += [("en", f"new york city {k % 7} of new york {k % 3} one two three four five") for k in range(40)] + [("en", "longest " * 30_000)]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n long, shard long")
    for top in (2000, 3):
        assert sorted(map(tuple, collocations(frame, 3, top).collect())) == expected(rows, 3, top)
    assert collocations(frame.limit(0)).count() == 0
