"""Rule spans against plain regular expressions, message passing against full enumeration, and redaction.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np

from tillroll.llm.personal_data import KINDS, OTHER, Field, document_personal_data, find_personal_data, candidate_nodes, redact_personal_data, redacted, rule_spans
from tillroll.llm.secrets import span_digests


def luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def base_spans(text: str | None) -> list[tuple[int, int, int]]:
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t, d: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t, d: all(int(p) <= 255 for p in t.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda t, d: 12 <= len(d) <= 19 and luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t, d: 9 <= len(d) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (p, passes) in enumerate(rules) for m in re.finditer(p, text or "") if passes(m[0], re.sub("[^0-9]", "", m[0])))


def check(rows, texts: dict) -> None:
    for r in rows:
        spans = base_spans(texts[r.doc_id])
        written = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        assert set(filter(None, written.split(","))) <= set(r.spans.split(","))
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[1] == k for s in spans) for k in range(4))


def test_rules_match_plain_patterns():
    rng = random.Random(8)
    keys = ["a.b", "@", "x-1", ".com", "_", " ", "1", "25", "255", ".", "+", "(", ")", "-", "4111 1111 1111 1111", "é", "+1 (555) 010-2030", "300", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(keys) for _ in range(rng.randrange(25)))
        assert rule_spans(text) == base_spans(text)


def test_documents(spark, sf001, odd):
    for tables in (sf001, odd):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
        rows = document_personal_data(spark, tables).collect()
        assert len(rows) == len(texts)
        check(rows, texts)


def test_message_passing_is_exact_on_a_chain():
    field = Field({("3", "11+"): 20, ("4", "8"): 9, ("3", "8"): 5, ("2", "16"): 4, ("pair", "3,4"): 5, ("pair", "4,4"): 8})
    text = "12345678 then 87654321 and 11112222 or +1 555 010 2030"
    nodes = candidate_nodes(text, rule_spans(text))
    assert len(nodes) == 4
    own = [np.exp(field._node.get(n.shape, np.zeros(5))) if not n.is_known else np.eye(5)[n.span.kind] + 1e-6 for n in nodes]
    exact = np.zeros((4, 5))
    for labels in itertools.product(range(5), repeat=4):
        weight = np.prod([own[k][x] for k, x in enumerate(labels)]) * np.prod([field._chain[a, b] for a, b in itertools.pairwise(labels)])
        for k, x in enumerate(labels):
            exact[k, x] += weight
    np.testing.assert_allclose(field.probabilities(nodes), exact / exact.sum(1, keepdims=True), atol=1e-6)


def test_repeated_number_is_found_without_its_prefix(spark):
    texts = {1: "call +1 (555) 010-2030 today, or 555-010-2030 again. Order 123456789 is ready.", 2: "555-010-2030", 3: None, 4: "", 5: "1" * 100_000 + "a" * 100_000}
    frame = spark.createDataFrame([(*item, 0, "p") for item in texts.items()], "doc_id long, text string, spans int, kind string")
    found = {r.doc_id: r for r in span_digests(find_personal_data(frame), KINDS).collect()}
    assert found[1].spans == "phone:5:22,phone:33:45"
    assert (found[1].n_phone, found[2].spans, found[3].spans) == (1, "phone:0:12", "")
    redacted = {r.doc_id: r for r in redact_personal_data(frame).collect()}
    assert redacted[1].text == "call <phone> today, or <phone> again. Order 123456789 is ready."
    assert (redacted[2].text, redacted[3].text, redacted[4].text, redacted[1].kind) == ("<phone>", None, "", "p")
    assert find_personal_data(frame.limit(0)).count() == redact_personal_data(frame.limit(0)).count() == 0
    assert OTHER == 4


def test_form_alone_and_repeated_addresses():
    field = Field({})
    texts = {
        "call (212) 555-0143 now": "call <phone> now",
        "jane.doe (at) example.com": "<email>",
        "jane.doe@example.com, jane.doe@example or jane.doe at example dot com": "<email>, <email> or <email>",
        "user@host, 123456789 of 2024-01-15, look at example dot com": "user@host, 123456789 of 2024-01-15, look at example dot com",
    }
    for text, expected in texts.items():
        assert redacted(text, field.spans(text, rule_spans(text))) == expected


def test_national_numbers_are_told_from_other_digits():
    """Numbers made up for the test, without any other document to learn from."""
    field = Field({})
    found = lambda text: [text[s.start : s.end] for s in field.spans(text, rule_spans(text))]
    for phone in ("0171 555 0123", "(212) 555-0143", "1-212-555-0143"):
        assert found(f"Call {phone} today") == [phone]
    for digits in ("100 200 3000", "314.159.2653", "12 000 000", "2021-03-04 10"):
        assert not found(f"All {digits} units")
