"""Document fingerprints that tell how much two versions share: invertible Bloom lookup sketches.

A sketch has a few cells. Each distinct paragraph digest is added to
``CELLS_PER_DIGEST`` of them, chosen by its hash; a cell keeps the number of its
digests, their exclusive or, and that of their check hashes. Subtracting two
sketches cancels what both versions have, and peeling (read a cell with one
digest, remove it everywhere, repeat) recovers the digests that only one has. If
too many differ for the cells, both texts are sketched again with four times as
many. The size of a comparison thus follows the difference, not the texts.

A paragraph is a line; its sentences are digested one by one, so that an edit
inside a long paragraph leaves the rest of it alone.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches, read_documents
from tillroll.llm.ordering import range_bounds, range_number, shuffle_partitions

CELLS = 24
CELLS_PER_DIGEST = 3
GROWTH = 4
PARAGRAPH = re.compile(r"[^\n]*?[.!?](?=\s)|[^\n]+")
SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
_CELL = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])


def paragraph_digests(text: str) -> frozenset[int]:
    """64-bit digests of the distinct paragraphs, without blanks around them."""
    parts = {part.strip() for part in PARAGRAPH.findall(text)}
    parts.discard("")
    return frozenset(int.from_bytes(blake2b(part.encode(), digest_size=8).digest(), "little") for part in parts)


def _check(digest: int) -> int:
    return (digest * 0x9E3779B97F4A7C15 >> 29) & 0xFFFFFFFF


def _cells(digest: int, n_cells: int) -> list[int]:
    """One cell in each third of the sketch."""
    third = n_cells // CELLS_PER_DIGEST
    return [k * third + (digest >> 21 * k) % third for k in range(CELLS_PER_DIGEST)]


class Sketch:
    """Counts, digests and check hashes of ``n_cells`` cells."""

    def __init__(self, digests: frozenset[int] = frozenset(), n_cells: int = CELLS):
        self.counts, self.digests, self.checks = [0] * n_cells, [0] * n_cells, [0] * n_cells
        for digest in digests:
            self.add(digest, 1)

    def add(self, digest: int, times: int) -> None:
        check = _check(digest)
        for cell in _cells(digest, len(self.counts)):
            self.counts[cell] += times
            self.digests[cell] ^= digest
            self.checks[cell] ^= check

    def minus(self, other: Sketch) -> Sketch:
        out = Sketch(n_cells=len(self.counts))
        out.counts = [a - b for a, b in zip(self.counts, other.counts, strict=True)]
        out.digests = [a ^ b for a, b in zip(self.digests, other.digests, strict=True)]
        out.checks = [a ^ b for a, b in zip(self.checks, other.checks, strict=True)]
        return out

    def peel(self) -> tuple[set[int], set[int]] | None:
        """Digests counted once more here, and once more in the sketch subtracted; None if some can't be told apart. Empties the sketch."""
        only: tuple[set[int], set[int]] = set(), set()
        waiting = list(range(len(self.counts)))
        while waiting:
            cell = waiting.pop()
            sign, digest = self.counts[cell], self.digests[cell]
            if abs(sign) == 1 and self.checks[cell] == _check(digest) and cell in (own := _cells(digest, len(self.counts))):
                only[sign < 0].add(digest)
                self.add(digest, -sign)
                waiting += own
        return None if any(self.counts) or any(self.digests) else only

    def text(self) -> str:
        """The cells as base64 text."""
        cells = np.zeros(len(self.counts), _CELL)
        cells["count"], cells["digests"], cells["checks"] = self.counts, self.digests, self.checks
        return base64.b64encode(cells.tobytes()).decode()


def differing_digests(a: frozenset[int], b: frozenset[int], sketches: tuple[Sketch, Sketch]) -> tuple[set[int], set[int]]:
    """Digests that only one version has, from the difference of their sketches, retried larger until it peels."""
    first, second = sketches
    while (found := first.minus(second).peel()) is None:
        n_cells = GROWTH * len(first.counts)
        first, second = Sketch(a, n_cells), Sketch(b, n_cells)
    return found


def likeness(a: frozenset[int], b: frozenset[int], sketches: tuple[Sketch, Sketch]) -> float:
    """Shared paragraphs over all distinct ones; 1 for two texts without any."""
    only_a, only_b = differing_digests(a, b, sketches)
    union = len(a) + len(only_b)
    return (len(a) - len(only_a)) / union if union else 1.0


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of (part, doc_id); each is compared with the row after it, guests only lend their text."""
    held, rows = None, []

    def sketched(text: str) -> tuple:
        digests = paragraph_digests(text)
        return text, digests, Sketch(digests)

    def compared(row: tuple, following: tuple) -> tuple:
        (doc_id, (text, digests, sketch)), (next_text, next_digests, next_sketch) = row, following
        cut = len(text) // 2
        edited = text[: len(text) - cut] + next_text[:cut]
        _, edited_digests, edited_sketch = sketched(edited)
        near_edited = likeness(digests, edited_digests, (sketch, edited_sketch))
        return doc_id, len(text), edited, sketch.text(), edited_sketch.text(), near_edited, likeness(digests, next_digests, (sketch, next_sketch))

    for batch in batches:
        for doc_id, text, is_guest in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["is_guest"].to_pylist(), strict=True):
            following = sketched(text or "")
            if held:
                rows.append(compared(held, following))
            held = None if is_guest else (doc_id, following)
        yield _batch(rows)
        rows = []


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA, strict=True)], schema=SCHEMA)


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every whole text and an edited version of it, and compare both with it.

    Needs ``doc_id`` and ``text``; other columns are ignored. The edit replaces
    the last half of a text by the beginning of the next document's, in
    ascending ``doc_id`` order (after the last comes the first). Null texts count
    as empty. Rows without an id come first, and repeated rows follow each other.
    A single row is its own next; no rows give no rows.

    Each range of ids is one task. The first row of a range is sent to the range
    before it as well, so a task has the successors of all its rows.
    """
    parts = shuffle_partitions(documents)
    bounds = range_bounds(documents, "doc_id", parts)
    ranged = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), range_number("doc_id", bounds).alias("own"))
    least = F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id"))
    firsts = {r["own"]: r["least"][1] for r in ranged.groupBy("own").agg(least.alias("least")).collect()}
    before, filled = [0] * (len(bounds) + 1), sorted(firsts)
    for part, earlier in zip(filled, filled[-1:] + filled[:-1], strict=True):
        before[part] = earlier
    first_id = F.get(F.lit([firsts.get(k) for k in range(len(before))] or [None]).cast("array<long>"), F.col("own"))
    own, guest = F.struct(F.col("own").alias("part"), F.lit(False).alias("is_guest")), F.struct(F.get(F.lit(before), F.col("own")).alias("part"), F.lit(True).alias("is_guest"))
    places = F.when(F.col("doc_id").eqNullSafe(first_id), F.array(own, guest)).otherwise(F.array(own))
    placed = ranged.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*")
    dealt = placed.repartitionById(len(before), "part").sortWithinPartitions("is_guest", "doc_id", "text").select("doc_id", "text", "is_guest")
    return map_batches(dealt, _compare, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table and of its edited texts."""
    found = compare_with_edits(read_documents(spark, tables_dir))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
