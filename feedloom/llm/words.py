"""Words of many texts at once, as numpy arrays over Arrow batches.

A word is a longest run of bytes other than space and the control characters
9 to 13 (tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, so that temporary arrays stay small; a longer text forms a slice alone.
SLICE_BYTES = 512 << 10

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash step and of its inverse modulo 2**64, for exponents below ``n`` at least."""
    if len(_powers[0]) < n:
        for k, step in enumerate((_STEP, _STEP_INVERSE)):
            table = np.full(max(n, SLICE_BYTES + 1), step, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def run_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[first:last]``: equal runs get equal hashes, wherever they stand."""
    powers, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))


@dataclass
class Words:
    """The words of ``rows`` texts in order: text number, first byte, end byte and hash of each."""

    rows: int
    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    hash: np.ndarray
    counts: np.ndarray


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case A to Z and leave every other byte."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words of the texts ``data[bounds[i]:bounds[i + 1]]``."""
    solid = (data != 32) & ((data < 9) | (data > 13))
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] = solid[edges]
    closes[edges - 1] = solid[edges - 1]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    counts = np.diff(np.searchsorted(first, bounds))
    row = np.repeat(np.arange(len(counts)), counts)
    return Words(len(counts), row, first, last, run_hashes(_BYTE_VALUES[data], first, last), counts)


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows of a batch in slices: which rows, the bytes of their texts, and where each text begins and ends. Null reads as empty."""
    texts = batch.column(column).fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, side="right")) - 1)
        yield slice(at, to), data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def byte_rows(values: np.ndarray) -> pa.Array:
    """A 2-D array as one binary value a row."""
    values = np.ascontiguousarray(values)
    width = values.dtype.itemsize * values.shape[1]
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(values), [None, pa.py_buffer(values.tobytes())]).cast(pa.binary())
