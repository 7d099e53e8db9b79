"""Secrets in documents: all rules matched in one pass over the bytes by one automaton.

The rules' patterns form one minimal automaton, whose transition table is
followed byte by byte. It tells where each rule's matches could end first and
where they do end; from there, the rule's pattern read backwards finds the start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.automata import Automaton, compile_backwards, compile_rules
from tillroll.llm.common import map_batches, read_documents

_ASSIGNED = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?"""

# A key up to its END line, past headers and empty lines, or else to the end of its base64 lines. Line breaks may be escaped.
_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[\x20\t]*"
_BASE64 = r"[A-Za-z0-9+/=]++[\x20\t]*(?=[\r\n\\]|\Z)"
_KEY_LINES = rf"(?:(?:{_BREAK}(?:{_BASE64}|[A-Za-z-]+:\x20[\x20-\x5b\x5d-\x7e]*)?)*+-----END [A-Z ]*PRIVATE KEY-----|(?:{_BREAK}{_BASE64})*+)"


class Rule(NamedTuple):
    """A pattern that ends in a run of one kind of characters, and the least length of that run."""

    kind: str
    pattern: str
    min_run: int = 0


# The first three are counted per document.
RULES = [
    Rule("assign", _ASSIGNED + r"[A-Za-z0-9+/_.=-]+", 12),
    Rule("access", r"AKIA[A-Z0-9]+", 14),
    Rule("hex", r"[0-9a-f]{16}[0-9a-f]*"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 20),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 10),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
]
COUNTED = ["assign", "access", "hex"]
# What belongs to a match beyond its pattern.
_CONTINUED = {"private_key": re.compile(_KEY_LINES.encode())}


def _start(backwards: Automaton, data: bytes, last: int, after: int) -> int:
    """The leftmost start, not before ``after``, of a match whose last byte is at ``last``."""
    table, ends = backwards
    state, start = 0, last
    for position in range(last, after - 1, -1):
        following = table[state][data[position]]
        if ends[following]:
            start = position
        elif following == state and len(set(table[state])) == 1:
            break
        state = following
    return start


class SecretScanner:
    """The compiled rules."""

    def __init__(self, rules: list[Rule] = RULES):
        self.rules = rules
        self.automaton = compile_rules([rule.pattern for rule in rules])
        self._backwards = [compile_backwards(rule.pattern) for rule in rules]

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of every secret, in order; leftmost and not overlapping within a rule."""
        table, ends = self.automaton
        state, before = 0, ends[0]
        first, after, found = [0] * len(self.rules), [0] * len(self.rules), []

        def close(number: int, end: int) -> None:
            rule = self.rules[number]
            if end - first[number] >= rule.min_run:
                start = _start(self._backwards[number], data, first[number], after[number])
                more = _CONTINUED[rule.kind].match(data, end) if rule.kind in _CONTINUED else None
                found.append((start, number, more.end() if more else end))
            after[number] = end

        for position, byte in enumerate(data):
            state = table[state][byte]
            now = ends[state]
            if now is not before:
                for number in before:
                    if number not in now:
                        close(number, position)
                for number in now:
                    if number not in before:
                        first[number] = position
                before = now
        for number in before:
            close(number, len(data))
        return sorted(found)


_scanners: list[SecretScanner] = []


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not _scanners:
        _scanners.append(SecretScanner())
    scanner = _scanners[0]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("is_base", pa.bool_())])
    for batch in batches:
        spans = []
        for text in batch["text"]:
            data = (text.as_py() or "").encode()
            rows, byte, char = [], 0, 0
            for start, number, end in scanner.scan(data):
                # Secrets are ASCII, so their length in bytes is that in characters.
                char, byte = char + len(data[byte:start].decode()), start
                kind = scanner.rules[number].kind
                rows.append({"kind": kind, "start": char, "end": char + end - start, "is_base": kind in COUNTED})
            spans.append(rows)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(span))], ["doc_id", "spans"])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Per document the ``spans`` (kind, start, end, is_base) of its secrets, in code points, by start.

    ``is_base`` marks the kinds that are counted per document.

    Needs ``doc_id`` and ``text``; other columns are ignored. Null and empty
    texts have none. Repeated rows and rows without an id are scanned one by one;
    no rows give no rows.
    """
    return map_batches(documents.select("doc_id", "text"), _scan_batches, "doc_id long, spans array<struct<kind: string, start: long, end: long, is_base: boolean>>")


def span_digests(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts by kind and a hash of the base spans, and all ``spans`` as text."""

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["is_base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["is_base"])
    return found.select("doc_id", *map(count, kinds), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of the whole ``documents`` table."""
    return span_digests(scan_secrets(read_documents(spark, tables_dir)), COUNTED)
