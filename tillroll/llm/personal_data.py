"""Personal data in documents: exact rules, extended by a skip-chain conditional random field.

The rules find e-mail addresses, IP addresses, payment cards and phone numbers
written in full. A mention that is written another way (a phone number without
its country code, or an address with "(at)") is found through its likeness to one
of those, or through its form alone: every run of a text that looks like a number
or an address is a node with a label, neighbours in the text share a potential, and
so do distant nodes that name the same number or address. Digits grouped as in phone
numbers speak for one. Loopy message passing then settles the labels of a document together.

The potentials are log ratios of counts over all documents, with the rules' own
spans as labels. What the rules miss is no proof of harmlessness, so the weight of
"no personal data" is bounded.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches, read_documents
from tillroll.llm.secrets import span_digests

KINDS = ["email", "ip", "card", "phone"]
OTHER = len(KINDS)
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A number of at least seven digits, in groups or not.
_NUMBER = re.compile(r"\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}")
_DIGIT = re.compile(r"[0-9]")
# What stands for the @ of an address, and a domain after it whose dots may be written out too.
_AT = re.compile(r"@|\x20?[\[({<]\x20?(?:at|AT|@)\x20?[\])}>]\x20?|\x20(?:at|AT)\x20(?=[A-Za-z0-9-]+\x20(?:dot|DOT)\x20)")
_DOT = r"(?:\.|\x20?[\[({<]\x20?(?:dot|DOT|\.)\x20?[\])}>]\x20?|\x20(?:dot|DOT)\x20)"
_HOST = re.compile(rf"([A-Za-z0-9-]+)((?:{_DOT}[A-Za-z0-9-]+)*)")

# Numbers whose last digits agree are taken for one another.
KEY_DIGITS = 7
SAME_KEY_WEIGHT = 4.0
# Numbers as dialled within a country, known without any example: an area code with its leading 0, or as in North
# America, where no area begins with 0 or 1 (made-up numbers may have an exchange with 0). Any other form is
# learned from the rules' phone numbers.
_NATIONAL = re.compile(r"\(?(0[1-9][0-9]{1,3}|(1[\x20.-]\(?)?[2-9][0-9]{2})\)?[\x20.-]{0,2}[02-9][0-9]{2}[\x20.-][0-9]{4}")
NATIONAL_FORM = "national"
ADDRESS_FORM = "@"
FORM_WEIGHT = 5.0
MAX_NODE_WEIGHT = 2.5
MAX_CHAIN_WEIGHT = 0.5
ROUNDS = 10
MIN_PROBABILITY = 0.6


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text."""

    start: int
    kind: int
    end: int


def _passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches of a local part and a domain, found from each @ so that long runs cost no more than their length."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield Span(start, 0, domain.end())
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def rule_spans(text: str) -> list[Span]:
    """Personal data written in full; leftmost and not overlapping within a kind."""
    found = list(_emails(text))
    if _DIGIT.search(text):
        found += [Span(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for kind, pattern in ((2, _CARD), (3, _PHONE)):
            for match in pattern.finditer(text):
                digits = re.sub("[^0-9]", "", match[0])
                if 12 <= len(digits) <= 19 and _passes_luhn(digits) if kind == 2 else 9 <= len(digits) <= 15:
                    found.append(Span(match.start(), kind, match.end()))
    return sorted(found)


class Node(NamedTuple):
    """A span with its look, the key that likens it to others, whether a rule labelled it, and its form, if that tells anything."""

    span: Span
    shape: str
    key: str
    is_known: bool
    form: str = ""


def phone_form(written: str) -> str:
    """``NATIONAL_FORM``, or the lengths of a number's groups of digits, as in 2-4-4, without a country code; empty for a single group."""
    if _NATIONAL.fullmatch(written):
        return NATIONAL_FORM
    groups = [str(len(g)) for g in re.findall("[0-9]+", written.replace("(0)", ""))][written.startswith("+") :]
    return "-".join(groups) if 2 <= len(groups) <= 6 else ""


def _address_nodes(text: str, known: list[Span]) -> Iterator[Node]:
    """The rules' e-mail addresses, and what looks like one but touches none of them."""
    for span in (s for s in known if s.kind == 0):
        local, _, domain = text[span.start : span.end].lower().rpartition("@")
        yield Node(span, "@", f"{local}@{domain.partition('.')[0]}", True)
    taken, k, free = sorted((s.start, s.end) for s in known), 0, 0
    for at in _AT.finditer(text):
        before = text[free : at.start()]
        start, host = free + len(before.rstrip(_LOCAL_PART)), _HOST.match(text, at.end())
        free = at.end()
        if start == at.start() or not host:
            continue
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k == len(taken) or taken[k][0] >= host.end():
            # A plain "at" may be just the word, as in "look at example dot com".
            form = ADDRESS_FORM if host[2] and at[0].strip().lower() != "at" else ""
            yield Node(Span(start, OTHER, host.end()), "@other", f"{text[start : at.start()]}@{host[1]}".lower(), False, form)


def candidate_nodes(text: str, known: list[Span]) -> list[Node]:
    """Runs of a text that look like numbers or addresses: those of the rules, and others that touch none of them."""
    nodes = list(_address_nodes(text, known))
    if not _DIGIT.search(text):
        return sorted(nodes)
    spans = [s for s in known if s.kind]
    taken, k, reach = sorted((s.start, s.end) for s in [*known, *(n.span for n in nodes)]), 0, 0
    for match in _NUMBER.finditer(text):
        while k < len(taken) and taken[k][0] < match.end():
            reach, k = max(reach, taken[k][1]), k + 1
        if reach <= match.start():
            spans.append(Span(match.start(), OTHER, match.end()))
    for span in spans:
        written = text[span.start : span.end]
        digits = re.sub("[^0-9]", "", written)
        marks = "".join(c for c in "+(.-" if c in written)
        nodes.append(Node(span, f"{min(len(digits), 20)}{marks}", digits[-KEY_DIGITS:], span.kind != OTHER, phone_form(written) if span.kind in (3, OTHER) and len(digits) <= 15 else ""))
    return sorted(nodes)


class Field:
    """Potentials of the random field, from counts of (what, of which) pairs."""

    def __init__(self, counts: dict[tuple[str, str], int]):
        labels = range(OTHER + 1)
        self._node = {}
        for shape in {of for what, of in counts if what.isdigit()}:
            seen = np.array([counts.get((str(k), shape), 0) + 0.5 for k in labels])
            self._node[shape] = np.clip(np.log(seen / seen.max()), -MAX_NODE_WEIGHT, 0)
        phones = {of: n for (what, of), n in counts.items() if what == "phone form"}
        self._form = {form: (3, min(FORM_WEIGHT, np.log((n + 0.5) / (counts.get(("other form", form), 0) + 0.5)))) for form, n in phones.items()}
        self._form = {form: (kind, weight) for form, (kind, weight) in self._form.items() if weight > 0}
        self._form |= {NATIONAL_FORM: (3, FORM_WEIGHT), ADDRESS_FORM: (0, FORM_WEIGHT)}
        pairs = np.array([[counts.get(("pair", f"{a},{b}"), 0) + 1.0 for b in labels] for a in labels])
        expected = pairs.sum(1, keepdims=True) * pairs.sum(0, keepdims=True) / pairs.sum()
        self._chain = np.exp(np.clip(np.log(pairs / expected), -MAX_CHAIN_WEIGHT, MAX_CHAIN_WEIGHT))
        self._skip = np.exp(SAME_KEY_WEIGHT * np.eye(len(labels)))

    def probabilities(self, nodes: list[Node]) -> np.ndarray:
        """Label probabilities of each node after ``ROUNDS`` of loopy message passing.

        Nodes with one key are linked one after the other, so that a number
        repeated a thousand times has a thousand links and not half a million.
        """
        n, labels = len(nodes), OTHER + 1
        own = np.ones((n, labels))
        for k, node in enumerate(nodes):
            if node.is_known:
                own[k] = np.eye(labels)[node.span.kind] + 1e-6
            elif node.shape in self._node:
                own[k] = np.exp(self._node[node.shape])
            if not node.is_known and node.form in self._form:
                kind, weight = self._form[node.form]
                own[k, kind] *= np.exp(weight)
        last: dict[str, int] = {}
        links = [(k, k + 1, self._chain) for k in range(n - 1)]
        for k, node in enumerate(nodes):
            if node.key in last:
                links.append((last[node.key], k, self._skip))
            last[node.key] = k
        if not links:
            return own / own.sum(1, keepdims=True)
        source = np.array([a for a, _, _ in links] + [b for _, b, _ in links])
        target = np.array([b for _, b, _ in links] + [a for a, _, _ in links])
        weights = np.array([w for *_, w in links] + [w.T for *_, w in links])
        back = np.roll(np.arange(len(source)), len(links))
        messages = np.full((len(source), labels), 1 / labels)
        for _ in range(ROUNDS):
            belief = np.log(own)
            np.add.at(belief, target, np.log(messages))
            sent = belief[source] - np.log(messages[back])
            sent = np.exp(sent - sent.max(1, keepdims=True))
            messages = np.einsum("ka,kab->kb", sent, weights)
            messages /= messages.sum(1, keepdims=True)
        belief = np.log(own)
        np.add.at(belief, target, np.log(messages))
        belief = np.exp(belief - belief.max(1, keepdims=True))
        return belief / belief.sum(1, keepdims=True)

    def spans(self, text: str, known: list[Span]) -> list[Span]:
        """The rules' spans and those that the field adds."""
        nodes = candidate_nodes(text, known)
        if all(node.is_known for node in nodes):
            return known
        chances = self.probabilities(nodes)
        added = [Span(node.span.start, int(p[:OTHER].argmax()), node.span.end) for node, p in zip(nodes, chances, strict=True) if not node.is_known and p[:OTHER].max() >= MIN_PROBABILITY]
        return sorted([*known, *added])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            nodes = candidate_nodes(text.as_py(), rule_spans(text.as_py())) if text.is_valid else []
            counts.update((str(node.span.kind), node.shape) for node in nodes)
            counts.update((f"{'phone' if node.is_known else 'other'} form", node.form) for node in nodes if node.form and node.form != ADDRESS_FORM)
            counts.update(("pair", f"{a.span.kind},{b.span.kind}") for a, b in zip(nodes, nodes[1:], strict=False))
    rows = [(*pair, n) for pair, n in counts.items()]
    columns = zip(*rows, strict=True) if rows else [[]] * 3
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], ["what", "of", "n"])


def fit_field(documents: DataFrame) -> Field:
    """The field's potentials from all documents; a few thousand summed counts at most reach the driver."""
    counts = map_batches(documents.select("text"), _count_batches, "what string, of string, n long")
    return Field({(r["what"], r["of"]): r["total"] for r in counts.groupBy("what", "of").agg(F.sum("n").alias("total")).collect()})


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per document the ``spans`` (kind, start, end, is_base) of its personal data, in code points, by start.

    ``is_base`` marks those that a rule found, as opposed to the field.

    Needs ``doc_id`` and ``text``; other columns are ignored. Null and empty
    texts have none. Repeated rows and rows without an id are searched one by
    one; no rows give no rows.
    """
    field = fit_field(documents)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("is_base", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for text in batch["text"].to_pylist():
                known = rule_spans(text or "")
                of_rules = set(known)
                spans.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "is_base": s in of_rules} for s in field.spans(text or "", known)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return map_batches(documents.select("doc_id", "text"), find, "doc_id long, spans array<struct<kind: string, start: long, end: long, is_base: boolean>>")


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, as in ``<email>``; of overlapping spans the first names it."""
    out, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with all their columns and personal data in ``text`` replaced; null texts stay null."""
    field = fit_field(documents)
    place = documents.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [redacted(t, field.spans(t, rule_spans(t))) if t is not None else None for t in batch.column(place).to_pylist()]
            columns = [*batch.columns[:place], pa.array(texts, pa.string()), *batch.columns[place + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return map_batches(documents, redact, documents.schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of the whole ``documents`` table."""
    return span_digests(find_personal_data(read_documents(spark, tables_dir)), KINDS)
