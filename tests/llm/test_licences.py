"""Licence scans against a search of every phrase and template at every place."""

from __future__ import annotations

import random
import re
from pathlib import Path

from tillroll.llm import licences
from tillroll.llm.licences import PHRASES, LicenceScanner, SuffixAutomaton, document_licences, scan_licences


def base(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_documents(spark, sf001, odd):
    for tables in (sf001, odd):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
        rows = document_licences(spark, tables).collect()
        assert len(rows) == len(texts)
        for r in rows:
            text = texts[r.doc_id] or ""
            assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(text)
            wanted = set(filter(None, r.base_labels.split(",")))
            wanted |= {label for label, notice in (("apache", "Apache License, V"), ("mit", "the MIT License"), ("cc-by-nc", "CC BY-NC")) if notice in text}
            assert set(filter(None, r.labels.split(","))) == wanted


def test_matching_statistics():
    rng = random.Random(2)
    for _ in range(300):
        templates = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 9))] for _ in range(3)]
        text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(40)]
        runs = {tuple(t[i:j]) for t in templates for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        automaton = SuffixAutomaton(templates)
        found = {position: (length, state) for position, length, state in automaton.matching_statistics(text) if length}
        for end in range(len(text)):
            longest = max((n for n in range(1, end + 2) if tuple(text[end + 1 - n : end + 1]) in runs), default=0)
            length, state = found.get(end, (0, 0))
            assert length == longest
            for number, at in automaton.ends[state].items() if length else ():
                assert templates[number][at - length : at] == text[end + 1 - length : end + 1]


def test_edited_template_is_still_covered():
    notice = "Redistribution and use in source AND binary forms, with or without ANY modification, are permitted provided that these following conditions are met"
    _, places, spans = LicenceScanner().scan("x " * 5 + notice)
    assert not places
    assert [(s.label, s.start) for s in spans if s.covered >= 0.8] == [("bsd", 5)]


def test_parts_and_whole_texts():
    scanner = LicenceScanner()
    texts = {f.stem: f.read_text() for f in (Path(licences.__file__).parent / "licence_texts").iterdir()}
    for name, text in texts.items():
        n_words, _, spans = scanner.scan("x " * 5 + text)
        label = name.partition("_")[0]
        longest = max((s for s in spans if s.covered >= 0.8), key=lambda s: s.end - s.start)
        assert (longest.label, longest.start, longest.end) == (label, 5, n_words), name
    for name, begin in (("mit", "THE SOFTWARE IS"), ("bsd_3", "THIS SOFTWARE IS")):
        part = texts[name][texts[name].index(begin) :]
        assert {s.label for s in scanner.scan(part)[2] if s.covered >= 0.8} == {name.partition("_")[0]}


def test_licences_of_one_family_are_told_apart():
    scanner = LicenceScanner()
    notice = "This work is licensed under a Creative Commons {} 4.0 International License."
    wanted = {notice.format(f"Attribution{full}"): f"cc-by{short}" for full, short in (("", ""), ("-NonCommercial", "-nc"), ("-ShareAlike", "-sa"), ("-NoDerivatives", "-nd"), ("-NonCommercial-ShareAlike", "-nc-sa"))}
    gnu = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    wanted |= {gnu.format("program", ""): "gpl", gnu.format("program", "Affero "): "agpl", gnu.format("library", "Lesser "): "lgpl"}
    texts = {f.read_text(): f.name.removesuffix(".txt").partition("_")[0] for f in (Path(licences.__file__).parent / "licence_texts").iterdir()}
    for text, label in (wanted | texts).items():
        assert {s.label for s in scanner.scan(text)[2] if s.covered >= 0.8} == {label}


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: "All rights; reserved! all RIGHTS reserved", 4: "cc-by " * 40_000, 5: "ccby é general public licenseß"}
    frame = spark.createDataFrame([(*item, 0, "p") for item in texts.items()], "doc_id long, text string, score int, labels string")
    rows = scan_licences(frame.union(frame)).collect()
    assert len(rows) == 10
    assert all((r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(texts[r.doc_id]) for r in rows)
    assert scan_licences(frame.limit(0)).count() == 0
