"""Licence texts and notices in documents, found with a suffix automaton of licence templates.

One automaton holds every run of words of every template. Reading a text word by
word, it always knows the longest run ending here that some template contains
(the matching statistics). Long maximal matches that follow each other in the
same template are chained over small gaps, and a template counts as found when a
chain covers most of it. Short fixed phrases are counted wherever they stand.

Whole licence texts are cut into passages, each a template, so that any longer part
of a licence is found. Passages of one licence that follow each other are one span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.common import map_batches, read_documents

WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")
# Phrases whose every occurrence counts, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Opening words of common licences, and notices that name them, as (label, words).
# Where several fit the same words, the one with most words in the text counts, so each licence needs its own.
TEMPLATES = [
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
# Terms of the Creative Commons attribution licences by label, in short and in full.
CC_TERMS = {
    "cc-by": ("cc by", "attribution"),
    "cc-by-sa": ("cc by sa", "attribution sharealike"),
    "cc-by-nd": ("cc by nd", "attribution noderivatives"),
    "cc-by-nc": ("cc by nc", "attribution noncommercial"),
    "cc-by-nc-sa": ("cc by nc sa", "attribution noncommercial sharealike"),
    "cc-by-nc-nd": ("cc by nc nd", "attribution noncommercial noderivatives"),
}
for _label, (_short, _full) in CC_TERMS.items():
    TEMPLATES += [(_label, f"licensed under {_short} 4 0"), (_label, f"this work is licensed under a creative commons {_full} 4 0 international license")]
MIN_MATCH_WORDS = 3
MAX_GAP_WORDS = 4
MIN_COVERED = 0.8
PASSAGE_WORDS = 25
# Words that a part of a licence text needs to be told from phrases that licences share.
MIN_TEXT_WORDS = 40


class Match(NamedTuple):
    """``length`` words of a text from ``start`` on, ending in ``state`` of the automaton."""

    start: int
    length: int
    state: int


class Span(NamedTuple):
    """Words ``start`` to ``end`` (exclusive) of a text, covering a share of a template."""

    label: str
    start: int
    end: int
    covered: float

    def overlaps(self, other: Span) -> bool:
        return self.start < other.end and other.start < self.end


def licence_passages() -> list[tuple[str, list[bytes]]]:
    """The texts in ``licence_texts`` in passages of about ``PASSAGE_WORDS`` words, with the licence that each file is named after."""
    passages = []
    for file in sorted(resources.files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        words = WORD_BYTES.findall(file.read_bytes().lower())
        n = max(1, len(words) // PASSAGE_WORDS)
        label = file.name.removesuffix(".txt").partition("_")[0]
        passages += [(label, words[len(words) * k // n : len(words) * (k + 1) // n]) for k in range(n)]
    return passages


def closest_notices(found: list[tuple[Span, int]]) -> list[Span]:
    """Notices, given with the number of their words in the text, less those that another one fits better.

    A notice of one licence nearly covers those of its kin; the words that tell them apart decide.
    """
    return [s for s, words in found if not any(more > words and s.label != other.label and s.overlaps(other) for other, more in found)]


def joined_passages(found: list[Span]) -> list[Span]:
    """Found passages joined by licence, less those inside a longer span of another licence, which shares their words."""
    joined: list[Span] = []
    for label in sorted({s.label for s in found}):
        own: list[Span] = []
        for span in sorted((s for s in found if s.label == label), key=lambda s: s.start):
            if own and span.start - own[-1].end <= PASSAGE_WORDS:
                own[-1] = own[-1]._replace(end=max(own[-1].end, span.end), covered=max(own[-1].covered, span.covered))
            else:
                own.append(span)
        joined += own
    kept: list[Span] = []
    reach = longest = 0
    for span in sorted(joined, key=lambda s: (s.start, -s.end)):
        if span.end > reach or span.end - span.start == longest:
            kept.append(span)
        if span.end > reach:
            reach, longest = span.end, span.end - span.start
    return kept


class SuffixAutomaton:
    """All runs of words of several templates."""

    def __init__(self, templates: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        # Where a run ends in each template that contains it.
        self.ends: list[dict[int, int]] = [{}]
        for number, words in enumerate(templates):
            last = 0
            for position, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.ends[last].setdefault(number, position)
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            for number, position in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, position)

    def _state(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, known, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            other = self.next[last][word]
            self.link[new] = other if self.length[other] == self.length[last] + 1 else self._split(last, other, word)
        return new

    def _split(self, before: int, state: int, word: bytes) -> int:
        """Part the shorter runs of ``state``, those that ``before`` and its suffixes reach, from the longer ones."""
        short = self._state(dict(self.next[state]), self.link[state], self.length[before] + 1)
        self.ends[short] = dict(self.ends[state])
        self.link[state] = short
        while before != -1 and self.next[before].get(word) == state:
            self.next[before][word] = short
            before = self.link[before]
        return short

    def find(self, words: list[bytes]) -> int:
        """The state of a run that some template contains."""
        state = 0
        for word in words:
            state = self.next[state][word]
        return state

    def matching_statistics(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(position, length, state) of the longest run of template words ending at each word that ends one."""
        following, link, lengths = self.next, self.link, self.length
        first, state, length = following[0], 0, 0
        for position, word in enumerate(words):
            if not state and word not in first:
                continue
            while state and word not in following[state]:
                state = link[state]
                length = lengths[state]
            state = following[state].get(word, 0)
            length = length + 1 if state else 0
            yield position, length, state


class LicenceScanner:
    """Finds phrases and templates in texts."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES):
        self.phrases = [(label, phrase.encode().split()) for phrase, label in phrases.items()]
        self.templates = [(label, text.encode().split()) for label, text in templates]
        self.n_notices = len(templates)
        self.templates += licence_passages()
        self.automaton = SuffixAutomaton([words for _, words in [*self.templates, *self.phrases]])
        # Phrases that end a run are those at its state and at its suffixes.
        own = {self.automaton.find(words): (label, len(words)) for label, words in self.phrases}
        self._ending: list[list[tuple[str, int]]] = []
        for state in range(len(self.automaton.next)):
            found = []
            while state > 0:
                if state in own:
                    found.append(own[state])
                state = self.automaton.link[state]
            self._ending.append(found)

    def scan(self, text: str) -> tuple[int, list[Span], list[Span]]:
        """Number of words, the places of phrases, and the spans that cover templates."""
        words = WORD_BYTES.findall(text.encode().lower())
        places, matches, last = [], [], Match(0, 0, 0)
        for position, length, state in self.automaton.matching_statistics(words):
            for label, size in self._ending[state]:
                if length >= size:
                    places.append(Span(label, position + 1 - size, position + 1, 1.0))
            start = position + 1 - length
            if last.length >= MIN_MATCH_WORDS and start != last.start:
                matches.append(last)
            last = Match(start, length, state)
        if last.length >= MIN_MATCH_WORDS:
            matches.append(last)
        return len(words), places, self._chains(matches)

    def _chains(self, matches: list[Match]) -> list[Span]:
        found, chains = [], {}
        for start, length, state in matches:
            for number, end in self.automaton.ends[state].items():
                if number >= len(self.templates):
                    continue
                first, text_end, template_end, covered = chains.get(number, (start, start, 0, 0))
                # A match may begin inside the one before; only what is new in text and template counts.
                new = min(length, start + length - text_end, end - template_end)
                if covered and (new <= 0 or start - text_end > MAX_GAP_WORDS):
                    found.append((number, first, text_end, covered))
                    first, covered, new = start, 0, length
                chains[number] = first, start + length, end, covered + new
        found += [(number, first, end, covered) for number, (first, end, _, covered) in chains.items()]
        shares = [Span(self.templates[n][0], first, end, covered / len(self.templates[n][1])) for n, first, end, covered in found]
        passages = [s for s, (n, *_) in zip(shares, found, strict=True) if n >= self.n_notices]
        notices = closest_notices([(s, words) for s, (n, _, _, words) in zip(shares, found, strict=True) if n < self.n_notices])
        # Single passages are common to many licences, and a notice may be part of another licence's text.
        whole = [s for s in joined_passages([s for s in passages if s.covered >= MIN_COVERED]) if s.end - s.start >= MIN_TEXT_WORDS]
        notices = [s for s in notices if not any(s.label != text.label and s.overlaps(text) for text in whole)]
        return sorted([*notices, *whole, *(s for s in passages if s.covered < MIN_COVERED)], key=lambda s: (s.start, s.label))


_scanners: list[LicenceScanner] = []


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not _scanners:
        _scanners.append(LicenceScanner())
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])
    types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            n_words, places, shares = _scanners[0].scan(text.as_py() or "")
            whole = [s for s in shares if s.covered >= MIN_COVERED]
            starts, base = [p.start for p in places], {p.label for p in places}
            score = max([s.covered for s in [*places, *shares]], default=0.0)
            spans = [s._asdict() for s in [*places, *whole]]
            rows.append((doc_id, n_words, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(base | {s.label for s in whole})), min(1.0, score), spans))
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def scan_licences(documents: DataFrame) -> DataFrame:
    """Per document: number of words, places of the phrases, labels, best covered share and spans.

    Needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of
    ASCII letters, digits and non-ASCII characters, A-Z lower-cased, and count
    from 0. Null and empty texts have no words and no labels. Repeated rows and
    rows without an id are scanned one by one; no rows give no rows.
    """
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<struct<label: string, start: long, end: long, covered: double>>"
    return map_batches(documents.select("doc_id", "text"), _scan_batches, schema)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of the whole ``documents`` table."""
    return scan_licences(read_documents(spark, tables_dir)).drop("spans")
