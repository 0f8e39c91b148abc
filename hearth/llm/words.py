"""Whole-batch text kernels: split, hash and window words without a Python loop over words.

A batch of texts is one byte buffer with row offsets (Arrow's own layout).  Words are the runs of bytes other
than ASCII white space, so no text is decoded and a word never crosses a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, which bounds the temporary arrays (a longer text is a slice of its own).
SLICE_BYTES = 1 << 20

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be undone modulo 2**64


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finishing steps of a multiply-xorshift hash)."""
    with np.errstate(over="ignore"):
        values = values ^ (values >> np.uint64(33))
        values = values * np.uint64(0xFF51AFD7ED558CCD)
        values = values ^ (values >> np.uint64(33))
        values = values * np.uint64(0xC4CEB9FE1A85EC53)
        return values ^ (values >> np.uint64(33))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n, kept for the next batch of the same task."""
    known = _POWERS.get(base)
    if known is None or known.size < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        with np.errstate(over="ignore"):
            known = np.cumprod(known, dtype=np.uint64)
        _POWERS[base] = known
    return known[:n]


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair, from one running sum."""
    n = values.size
    with np.errstate(over="ignore"):
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * powers(_BASE, n), out=total[1:])
        undo = powers(pow(_BASE, -1, 1 << 64), n + 1)
        return mix((total[ends] - total[starts]) * undo[starts])


@dataclass
class Words:
    """The words of some texts: byte ranges in ``data``; row r owns words ``rows[r]`` to ``rows[r + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        return rolling(_BYTE_CODES[self.data], self.starts, self.ends)


def find_words(texts: pa.Array) -> Words:
    """Split every text at ASCII white space; a null text has no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8)[offsets[0] : offsets[-1]] if held and offsets[-1] else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(data.size + 2, dtype=bool)  # padded by a break on either side
    inside[1:-1] = ~_BREAKS[data]
    row_start = np.zeros(data.size + 1, dtype=bool)
    row_start[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | row_start[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | row_start[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about ``SLICE_BYTES`` together."""
    if not batch.num_rows:
        return
    sizes = batch.column(text).cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset + 1 : sizes.offset + len(sizes) + 1]
    at, begun = 0, int(ends[0] - len(sizes[0].as_buffer()))
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, begun + SLICE_BYTES, side="right")))
        yield batch.slice(at, to - at)
        at, begun = to, int(ends[to - 1])
