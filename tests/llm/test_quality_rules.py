"""Text statistics against plain Python, and verdicts against held-out labels."""

from __future__ import annotations

import re
from collections import Counter

from tillroll.llm.quality_rules import document_quality, posteriors, rate_quality


def statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if seen[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), n_symbols, len(lines) - len(set(lines)), len(repeated), failed


def check(rows, texts: dict) -> None:
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == statistics(texts[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_documents(spark, sf001, odd):
    for tables in (sf001, odd):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
        rows = document_quality(spark, tables).collect()
        assert len(rows) == len(texts)
        check(rows, texts)
        labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
        rated = Counter((labels[r.doc_id], r.kept) for r in rows if r.doc_id in labels and not r.base_failed)
        assert rated[1, False] <= 0.01 * rated[1, True]
        assert rated[0, True] <= 0.1 * (rated[0, False] + rated[0, True])


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: " \n\n\t\n", 4: "a b c a b c", 5: "x x x x", 6: "same line\n same line\nsame line\n\n", 7: "word " * 60_000, 8: "é#\x0bß|"}
    frame = spark.createDataFrame([(*item, 0, "p") for item in texts.items()], "doc_id long, text string, words int, votes string")
    check(rate_quality(frame.union(frame)).collect(), texts)
    assert rate_quality(frame.limit(0)).count() == 0


def test_posteriors_do_not_trade_places():
    clean, starred = "1,1,1,1,1,1,1", "-1,-1,1,1,1,1,1"
    for n_clean, n_starred in ((1, 0), (1000, 80), (10**9, 10**8), (5, 1)):
        found = posteriors({clean: n_clean, starred: n_starred})
        assert found[clean] > 0.5 > found[starred]


def test_an_unreliable_rule_loses_its_say():
    """The last rule calls every fifth document poor, whatever the others say."""
    clean, starred = "1,1,1,1,1,1,{}", "-1,-1,1,1,1,1,{}"
    found = posteriors({clean.format(1): 8000, clean.format(-1): 2000, starred.format(1): 480, starred.format(-1): 120})
    assert min(found[clean.format(1)], found[clean.format(-1)]) > 0.9
    assert max(found[starred.format(1)], found[starred.format(-1)]) < 0.1
