"""Token files against direct encoding, and exact round trips of the file format."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillroll.llm.token_files import BLOCK_IDS, TokenFileWriter, read_token_file, read_token_files, token_files_round_trip, write_token_files
from tillroll.llm.tokens import vocabulary_path


def expected(rows: list[tuple]) -> list[tuple]:
    whole, start, out = Tokenizer.from_file(vocabulary_path()), 0, []
    whole.encode_special_tokens = True
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_files_hold_every_document(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    got = [tuple(r) for r in token_files_round_trip(spark, tables).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected(rows)


def test_format_round_trip():
    rng = np.random.default_rng(1)
    documents = [(k if k % 7 else None, rng.integers(0, 2**32, n, dtype=np.uint32).tobytes()) for k, n in enumerate([0, 5, BLOCK_IDS - 5, BLOCK_IDS * 3 + 1, 1, 0])]
    for rows in (documents, []):
        sink = pa.BufferOutputStream()
        writer = TokenFileWriter(sink)
        for row in rows:
            writer.add(*row)
        assert writer.close() == sum(len(ids) for _, ids in rows) // 4
        data = sink.getvalue()
        assert list(read_token_file(pa.BufferReader(data))) == rows
    with pytest.raises(ValueError, match="cut short"):
        list(read_token_file(pa.BufferReader(data[:-1])))


def test_odd_rows(spark, tmp_path):
    rows = [(5, "b a"), (5, "b a"), (None, "x"), (2, None), (2, ""), (-9, "long " * 200_000)]
    frame = spark.createDataFrame([(*r, "p", 3) for r in rows], "doc_id long, text string, path string, start int")
    read = read_token_files(write_token_files(frame, f"file://{tmp_path}/a", vocabulary_path())).collect()
    assert sorted((r.start, r.doc_id, len(r.ids) // 4, zlib.crc32(r.ids)) for r in read) == [(s, d, n, c) for d, s, n, c in expected(rows)]
    assert read_token_files(write_token_files(frame.limit(0), f"file://{tmp_path}/b", vocabulary_path())).count() == 0
