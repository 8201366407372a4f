"""Vectorised 64-bit fingerprints of byte and word ranges, for use inside Spark tasks.

Texts of an Arrow column are handled as one flat byte buffer.  ``RangeHash`` gives the
fingerprint of any range of it from two prefix sums, so a window of any length costs the same.
A fingerprint depends on content only: equal ranges have equal fingerprints in every task.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES, CHUNK_TEXTS = 2 << 20, 50_000
_BASE = 0x9E3779B97F4A7C15
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers_to(n: int, sign: int) -> np.ndarray:
    """Powers 0..n of the base (sign 1) or of its inverse modulo 2**64 (sign -1)."""
    if len(_powers[sign]) <= n:
        base = _BASE if sign == 1 else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, CHUNK_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        _powers[sign] = np.cumprod(steps, out=steps)
    return _powers[sign]


class RangeHash:
    """Fingerprints of ranges of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        sums = self.sums[1:]
        np.multiply(values, _powers_to(len(values), 1)[:len(values)], out=sums)
        np.cumsum(sums, out=sums)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _powers_to(len(self.sums), -1)[start])

    def windows(self, size: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """Fingerprints of all windows of one size that lie between ``start`` and ``end``, in order."""
        sums = self.sums[start:None if end is None else end + 1]
        n = max(0, len(sums) - size)
        return mix((sums[size:] - sums[:n]) * _powers_to(len(self.sums), -1)[start:start + n])


def byte_hash(data: np.ndarray) -> RangeHash:
    return RangeHash(_BYTE_VALUES[data])


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the n + 1 offsets between them; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give freed memory back to the system: worker processes live on between stages, beside new ones.

    Powers of the base are freed too; the next fingerprints make them anew.
    """
    for sign in _powers:
        _powers[sign] = np.ones(1, np.uint64)
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def releasing(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``task``, a function for ``mapInArrow``, with its memory given back once it has ended and all that it held is freed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return run


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds at most ``limit`` bytes and ``CHUNK_TEXTS`` texts, or one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = min(start + CHUNK_TEXTS, max(start + 1, int(np.searchsorted(ends, before + limit, "right"))))
            yield batch.slice(start, stop - start)
            start = stop
        release_memory()


class Words:
    """The words of a run of texts: byte ranges, fingerprints and the range of words of each text.

    ``is_word`` says for each byte value whether it belongs to a word.  No word crosses two texts.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, lower: bool = False):
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        inside = is_word[data]
        first, last = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
        first[offsets] = last[offsets] = True
        first[1:-1] |= ~inside[:-1]
        last[1:-1] |= ~inside[1:]
        self.start = np.flatnonzero(inside & first[:-1])
        self.end = np.flatnonzero(inside & last[1:]) + 1
        self.hash = byte_hash(data)(self.start, self.end)
        self.offsets = np.searchsorted(self.start, offsets)
        self.data = data


def _table(separators: str) -> np.ndarray:
    table = np.ones(256, bool)
    table[np.frombuffer(separators.encode("latin-1"), np.uint8)] = False
    return table


#: Words are runs of anything but ASCII white space.
BETWEEN_SPACES = _table(" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of everything beyond ASCII.
LETTERS_AND_DIGITS = _table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


def signed(x: np.ndarray) -> pa.Array:
    """Fingerprints as Spark longs."""
    return pa.array(x.view(np.int64))
