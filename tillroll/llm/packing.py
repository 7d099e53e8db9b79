"""Packing of tokenised documents into training sequences of one fixed length.

Documents longer than a sequence fill whole ones first. What is left of them,
and all shorter documents, are packed by their lengths: shallow combinations of
two or three lengths that fill a sequence exactly are enumerated, non-negative
least squares finds how often to use each so that the counts match the histogram
of lengths, and the rounded counts are packed. The remaining pieces are packed
greedily, longest first, cut where a sequence is full.

Every task packs the documents it reads in groups of bounded size, and what does
not fill a sequence moves on to the next group, so nothing is shuffled and no
length can become a hot spot. Only the end of a partition leaves tokens that fill
no sequence; they are cut into lengths that are powers of two.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches, read_documents
from tillroll.llm.tokens import ID_BYTES, encoder, vocabulary_path

SEQUENCE_TOKENS = 2048
END_ID = 1
# Tokens that a task packs together; more gives the histogram more choice and takes more memory.
GROUP_TOKENS = 1 << 22
SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class Piece(NamedTuple):
    """Consecutive ids of one document, from ``start`` on."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * ID_BYTES
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + length, ids=self.ids[at:])


def combinations(lengths: np.ndarray, total: int) -> np.ndarray:
    """Rows (a, b, c) of present lengths that add up to ``total``: pairs (c = 0) and triples with a repeated length."""
    present = np.zeros(total + 1, bool)
    present[lengths] = True
    pairs = np.stack([lengths, total - lengths, np.zeros_like(lengths)], axis=1)[2 * lengths <= total]
    twice = lengths[2 * lengths < total]
    triples = np.stack([twice, twice, total - 2 * twice], axis=1)
    return np.concatenate([rows[present[rows[:, k]]] for rows, k in ((pairs, 1), (triples, 2))])


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that its lengths match the histogram.

    Projected gradient steps with momentum. Length 0 stands for no document and has no weight.
    """
    weight = (combos > 0).astype(float)

    def used(counts: np.ndarray) -> np.ndarray:
        return np.bincount(combos.ravel(), (weight * counts[:, None]).ravel(), len(histogram))

    # The largest row sum of A'A bounds its largest eigenvalue, and so the step.
    step = 1 / max(1.0, (weight * used(np.ones(len(combos)))[combos]).sum(axis=1).max(initial=1.0))
    counts = ahead = np.zeros(len(combos))
    for k in range(steps):
        gradient = (weight * (used(ahead) - histogram)[combos]).sum(axis=1)
        following = np.maximum(0.0, ahead - step * gradient)
        ahead, counts = following + k / (k + 3) * (following - counts), following
    return counts


def copies_apart(pieces: list[Piece]) -> list[Piece]:
    """First one piece of each document, then each document's second one, and so on."""
    seen: Counter = Counter()
    rounds: list[list[Piece]] = [[]]
    for piece in pieces:
        at = seen[piece.doc_id]
        if at == len(rounds):
            rounds.append([])
        rounds[at].append(piece)
        seen[piece.doc_id] += piece.doc_id is not None
    return [piece for pieces in rounds for piece in pieces]


def pack_group(pieces: list[Piece], total: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences from the pieces, and those left that fill none.

    Copies of one document have one length, which would bring them together;
    they go into different sequences as far as there are others to put between.
    """
    sequences: list[list[Piece]] = []
    by_length: dict[int, deque[Piece]] = defaultdict(deque)
    for piece in copies_apart(pieces):
        while piece.length >= total:
            full, piece = piece.cut(total)
            sequences.append([full])
        if piece.length:
            by_length[piece.length].append(piece)
    histogram = np.zeros(total + 1)
    for length, found in by_length.items():
        histogram[length] = len(found)
    combos = combinations(np.flatnonzero(histogram), total)
    counts = np.rint(repeat_counts(combos, histogram)).astype(int)
    for k in np.argsort(-counts, kind="stable"):
        parts = [int(x) for x in combos[k] if x]
        for _ in range(counts[k]):
            if any(len(by_length[x]) < parts.count(x) for x in parts):
                break
            # From both ends of a repeated length, where copies lie apart.
            chosen = [by_length[x].popleft() if x in parts[:i] else by_length[x].pop() for i, x in enumerate(parts)]
            named = [piece.doc_id for piece in chosen if piece.doc_id is not None]
            if len(set(named)) < len(named):
                for piece in chosen:
                    by_length[piece.length].append(piece)
                break
            sequences.append(chosen)
    left, room = [], total
    for piece in copies_apart([piece for length in sorted(by_length, reverse=True) for piece in by_length[length]]):
        if piece.length >= room:
            end, piece = piece.cut(room)
            sequences.append([*left, end])
            left, room = [], total
        if piece.length:
            left.append(piece)
            room -= piece.length
    return sequences, left


def power_of_two_tails(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Sequences whose lengths are decreasing powers of two, holding the pieces in order."""
    size = sum(piece.length for piece in pieces)
    pieces = pieces[::-1]
    for bit in reversed(range(size.bit_length())):
        room, sequence = size & (1 << bit), []
        while room:
            piece, rest = pieces.pop().cut(room)
            sequence.append(piece)
            room -= piece.length
            if rest.length:
                pieces.append(rest)
        if sequence:
            yield sequence


def pack_documents(documents: DataFrame, vocabulary: str, total: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Encode every whole text and deal its ids to sequences of ``total`` tokens, one row per piece.

    Needs ``doc_id`` and ``text``; other columns are ignored. Each document ends
    with ``end_id``; a null or empty text is that id alone. Each row holds the
    ``ids`` (little-endian unsigned 32-bit integers) from ``start`` on of a
    document of ``doc_tokens`` ids, placed at ``offset`` of a sequence. Rows
    without an id and repeated rows are packed like any other, each on its own.
    No rows give no sequences. Sequence numbers are unique, not consecutive.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, end_id.to_bytes(ID_BYTES, "little")
        sequence_id = TaskContext.get().partitionId() << 33

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence_id
            out = []
            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    out.append((*piece, sequence_id, offset))
                    offset += piece.length
                sequence_id += 1
            columns = zip(*out, strict=True) if out else [[]] * len(SCHEMA)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA, strict=True)], schema=SCHEMA)

        waiting, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py()) + end
                waiting.append(Piece(doc_id, 0, ids, len(ids) // ID_BYTES))
                held += len(ids) // ID_BYTES
                if held >= GROUP_TOKENS:
                    full, waiting = pack_group(waiting, total)
                    held = sum(piece.length for piece in waiting)
                    yield rows(full)
        full, waiting = pack_group(waiting, total)
        yield rows([*full, *power_of_two_tails(waiting)])

    return map_batches(documents.select("doc_id", "text"), pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_pieces(packed: DataFrame) -> DataFrame:
    """Packed rows with the length and checksum of each piece in place of its ids."""
    length = (F.length("ids") / ID_BYTES).cast("long")
    return packed.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences."""
    return packed_pieces(pack_documents(read_documents(spark, tables_dir), vocabulary_path()))
