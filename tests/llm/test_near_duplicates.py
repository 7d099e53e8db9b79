"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import pytest

from tillroll.llm import near_duplicates as operator
from tillroll.llm.near_duplicates import near_duplicate_groups, near_duplicates

SCHEMA = "doc_id long, text string"


def shingle_set(text: str | None) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def brute_force(rows: list[tuple]) -> dict:
    sets = {d: shingle_set(t) for d, t in rows}
    with_word = {}
    for d, s in sets.items():
        for x in s:
            with_word.setdefault(x, []).append(d)
    shared = {}
    for ids in with_word.values():
        for i, a in enumerate(ids):
            for b in ids[i + 1 :]:
                shared[a, b] = shared.get((a, b), 0) + 1
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for (a, b), n in shared.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def found(df) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_groups_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    assert found(near_duplicates(spark, tables)) == brute_force(rows)


def test_chains_and_large_groups(spark):
    """Made-up edits: a chain whose ends differ, and many near copies of one text."""
    rng = random.Random(3)
    words = [f"w{rng.randrange(900)}" for _ in range(400)]
    rows = []
    for i in range(60):
        rows.append((i, " ".join(words)))
        for _ in range(4):
            words[rng.randrange(400)] = f"x{rng.randrange(900)}"
    base = [f"y{rng.randrange(900)}" for _ in range(300)]
    for i in range(100, 400):
        copy = list(base)
        for _ in range(rng.randrange(14)):
            copy[rng.randrange(300)] = f"z{rng.randrange(900)}"
        rows.append((i, " ".join(copy)))
    rng.shuffle(rows)
    assert found(near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)


def test_a_large_group_with_looser_copies_is_split(spark, monkeypatch):
    """Made-up copies of one text, half of them so loose that only some resemble another; blocks are small here."""
    monkeypatch.setattr(operator, "BLOCK_ROWS", 16)
    rng = random.Random(11)
    base = [f"y{rng.randrange(900)}" for _ in range(300)]
    rows = []
    for i in range(600):
        copy = list(base)
        for _ in range(rng.randrange(6) if i % 2 else rng.randrange(8, 24)):
            copy[rng.randrange(300)] = f"z{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    want = brute_force(rows)
    assert 10 < sum(kept for _, _, kept in want.values()) < 290
    assert found(near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))) == want


def test_short_texts_are_all_linked(spark):
    """Made-up pairs of eight and seven words, with three of four shingles in common."""
    rng = random.Random(5)
    rows = []
    for i in range(0, 4000, 2):
        words = [f"w{rng.randrange(10**9)}" for _ in range(8)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:7]))]
    assert found(near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one\x0btwo "), (6, "two one"), (7, "É a b c d"), (8, "é a b c d"), (9, "word " * 50_000), (10, "WORD " * 7)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", component_id string, id int")
    assert found(near_duplicate_groups(frame)) == brute_force(rows)
    assert near_duplicate_groups(frame.limit(0)).count() == 0
    repeated = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None)], SCHEMA)
    got = sorted(map(tuple, near_duplicate_groups(repeated).collect()), key=str)
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (None, 0, None, True), (None, 1, None, True)]
