"""Cached piecewise encoding against the tokenizer applied to whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillroll.llm.tokens import encoder, vocabulary_path

WHOLE = Tokenizer.from_file(vocabulary_path())
WHOLE.encode_special_tokens = True


def check(text: str) -> None:
    assert np.frombuffer(encoder(vocabulary_path()).encode(text), "<u4").tolist() == WHOLE.encode(text, add_special_tokens=False).ids


@settings(max_examples=2000, deadline=None)
@given(st.text(alphabet="ab' s1,\n\t  \x1c\x85éß中<|>", max_size=30) | st.text(max_size=30))
def test_any_text(text):
    check(text)


def test_documents(sf0001):
    for text in pq.read_table(f"{sf0001}/documents.parquet")["text"].to_pylist():
        check(text)
    check(" a  b <|endoftext|> it's  ")
    assert encoder(vocabulary_path()).encode(None) == b""
