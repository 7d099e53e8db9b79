"""Token ids of documents in compact binary files, written and read by Spark tasks.

A file holds the ids of its documents in blocks of ``BLOCK_IDS``. A block is
stored as one plane per byte of an id (all lowest bytes, then all second bytes,
...), each compressed with zstandard: neighbouring ids differ mostly in their
low bytes, so the high planes shrink to almost nothing. Layout:

    planes of block 0, planes of block 1, ..., index, length of index (8 bytes), MAGIC

The compressed index lists the number of blocks and documents, the stored size
of every plane, and each document's id (with a null flag) and number of tokens.
A reader finds any block from it without touching the others.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches, read_documents, stored
from tillroll.llm.ordering import range_bounds, range_number, shuffle_partitions
from tillroll.llm.tokens import ID_BYTES, encoder, vocabulary_path
from tillroll.session import scratch_dir

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 16
END_ID = 0
FILES_SCHEMA = "part int, path string, n_tokens long"
# Ids handed back to Spark at a time.
READ_BYTES = 8 << 20


class TokenFileWriter:
    """Writes one file, holding a single block of ids in memory."""

    def __init__(self, out):
        self._out, self._zstd, self._left = out, zstandard.ZstdCompressor(level=3), bytearray()
        self._sizes: list[int] = []
        self._documents: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._documents.append((doc_id is None, doc_id or 0, len(ids) // ID_BYTES))
        self._left += ids
        size = BLOCK_IDS * ID_BYTES
        whole = len(self._left) // size * size
        for k in range(0, whole, size):
            self._block(bytes(self._left[k : k + size]))
        del self._left[:whole]

    def _block(self, ids: bytes) -> None:
        for plane in np.frombuffer(ids, np.uint8).reshape(-1, ID_BYTES).T:
            packed = self._zstd.compress(plane.tobytes())
            self._sizes.append(len(packed))
            self._out.write(packed)

    def close(self) -> int:
        """Write what is left and the index; returns the number of tokens."""
        if self._left:
            self._block(bytes(self._left))
        documents = np.array(self._documents, "<i8").reshape(-1, 3)
        head = np.array([len(self._sizes) // ID_BYTES, len(documents)], "<i8")
        index = self._zstd.compress(head.tobytes() + np.array(self._sizes, "<i8").tobytes() + documents.tobytes())
        self._out.write(index + len(index).to_bytes(8, "little") + MAGIC)
        return int(documents[:, 2].sum())


def read_token_file(file) -> Iterator[tuple[int | None, bytes]]:
    """The documents of one open file in order, with their ids; holds a block and a document in memory."""
    unpack = zstandard.ZstdDecompressor().decompress
    end = file.size() - len(MAGIC) - 8
    file.seek(end)
    length, magic = int.from_bytes(file.read(8), "little"), file.read(len(MAGIC))
    if magic != MAGIC:
        raise ValueError("not a token file, or cut short")
    file.seek(end - length)
    index = np.frombuffer(unpack(file.read(length)), "<i8")
    n_blocks = int(index[0])
    sizes, documents = index[2 : 2 + n_blocks * ID_BYTES].reshape(-1, ID_BYTES), index[2 + n_blocks * ID_BYTES :].reshape(-1, 3)
    file.seek(0)
    left, block = bytearray(), 0
    for is_null, doc_id, n_tokens in documents.tolist():
        while len(left) < n_tokens * ID_BYTES:
            planes = [np.frombuffer(unpack(file.read(int(size))), np.uint8) for size in sizes[block]]
            left += np.stack(planes, axis=1).tobytes()
            block += 1
        yield None if is_null else doc_id, bytes(left[: n_tokens * ID_BYTES])
        del left[: n_tokens * ID_BYTES]


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encode every whole text, write the ids in ascending ``doc_id`` order, and list the files.

    Needs ``doc_id`` and ``text``; other columns are ignored. Each document is
    followed by ``end_id``; null and empty texts have that id only. Rows without
    an id come first; repeated rows are written as often as they occur. Returns
    (part, path, n_tokens) in the order of the ids; no rows give no files. A
    repeated task writes a file of its own, and only the listed ones count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, writer = encoder(vocabulary).encode, end_id.to_bytes(ID_BYTES, "little"), None
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        name = f"part-{part:05d}-{uuid.uuid4().hex[:8]}.ids"
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                if writer is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}")
                    writer = TokenFileWriter(out)
                writer.add(doc_id, encode(text.as_py()) + end)
        if writer:
            n_tokens = writer.close()
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": f"{folder}/{name}", "n_tokens": n_tokens}], pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_tokens", pa.int64())]))

    parts = shuffle_partitions(documents)
    bounds = range_bounds(documents, "doc_id", parts)
    dealt = documents.select("doc_id", "text").repartitionById(len(bounds) + 1, range_number("doc_id", bounds))
    return stored(map_batches(dealt.sortWithinPartitions("doc_id", "text"), write, FILES_SCHEMA))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: (doc_id, start, ids).

    ``ids`` are little-endian unsigned 32-bit integers and ``start`` counts the
    tokens of all documents before it. Each file is read by one task, in order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
        for listed in batches:
            for row in listed.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                start, rows, held = row["first"], [], 0
                with store.open_input_file(path) as file:
                    for doc_id, ids in read_token_file(file):
                        rows.append({"doc_id": doc_id, "start": start, "ids": ids})
                        start += len(ids) // ID_BYTES
                        held += len(ids)
                        if held > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    # One row per file, so this window is small however large the files are.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    number = F.row_number().over(Window.orderBy("part")) - 1
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("first"), number.alias("number"))
    return map_batches(placed.repartitionById(max(1, files.count()), "number"), read, "doc_id long, start long, ids binary")


def token_files_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of the whole ``documents`` table and sum up what the files hold per document."""
    files = write_token_files(read_documents(spark, tables_dir), scratch_dir(spark, "token-files"), vocabulary_path())
    return read_token_files(files).select("doc_id", "start", (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
