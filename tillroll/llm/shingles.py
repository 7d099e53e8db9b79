"""Word shingles of document texts as 64-bit hashes, computed over whole Arrow batches.

Words are runs of anything but ASCII white space, with A-Z lower-cased. Texts
are hashed straight from Arrow's UTF-8 buffers, a few megabytes at a time, so
memory does not depend on the batch size (one text longer than that is
processed alone).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(20240229)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLACE = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < n:
        _tables["up"], _tables["down"] = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
    return _tables["up"][:n], _tables["down"][:n]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and 64-bit hash of each word in a buffer of UTF-8 bytes."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    inside = np.concatenate(([False], ~_IS_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    total = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_CODE[data] * up[:-1], dtype=np.uint64)))
    return starts, mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _ODD)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, its distinct shingles as sorted hashes.

    A text with fewer words than a shingle has its whole word sequence as its
    only one; a null text or one without words has none.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield from _chunk_sets(data, offsets[first : last + 1])
        first = last


def _chunk_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    # A blank between texts keeps the last word of one apart from the first of the next.
    n_texts = len(offsets) - 1
    joined = np.full(int(offsets[-1] - offsets[0]) + n_texts, 32, np.uint8)
    begins = offsets[:-1] - offsets[0] + np.arange(n_texts)
    keep = np.ones(len(joined), bool)
    keep[begins + np.diff(offsets)] = False
    joined[keep] = data[offsets[0] : offsets[-1]]
    starts, words = word_hashes(joined)
    bounds = np.append(np.searchsorted(starts, begins), len(starts))
    placed = max(0, len(words) - SHINGLE_WORDS + 1)
    runs = np.zeros(placed, np.uint64)
    for k in range(SHINGLE_WORDS):
        runs += words[k : k + placed] * _PLACE[k]
    runs = mix(runs)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            found = np.sort(runs[a : b - SHINGLE_WORDS + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif b > a:
            short = (words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mix(np.array([short], np.uint64))
        else:
            yield np.empty(0, np.uint64)
