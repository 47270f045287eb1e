"""Words, word windows and lines of whole texts as numpy arrays.

Texts arrive as Arrow string columns. They are handled in blocks of about a
megabyte (a longer text is a block of its own), so memory depends on the
longest text and not on the number of rows. A word is a run of bytes without
ASCII white space; hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_BASE, _WORD_BASE, _SECOND_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the odd number ``base`` and of its inverse, modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = n + n // 8  # the next blocks are about as large
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            t = np.full(size, b, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        if size > 4 * BLOCK_BYTES:  # of a very long text: not kept
            return tables[0][:n], tables[1][:n]
        _powers[base] = (tables[0], tables[1])
    return _powers[base][0][:n], _powers[base][1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BYTE_BASE) -> np.ndarray:
    """Polynomial hashes of ``values[start:end]``, from running sums."""
    up, down = _power_tables(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Words:
    """The words of the texts of one block.

    ``first[i]:first[i + 1]`` are the words of text i; ``starts`` and ``ends``
    are byte positions in ``data``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False):
        self.data, self.bounds = (LOWER[data] if lower else data), bounds
        space = _SPACE[data]
        before, after = np.ones(len(data), bool), np.ones(len(data), bool)
        before[1:], after[:-1] = space[:-1], space[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        before[edges], after[edges - 1] = True, True
        self.starts = np.flatnonzero(before & ~space)
        self.ends = np.flatnonzero(after & ~space) + 1
        self.first = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(bounds) - 1), self.counts)
        self._hashes: np.ndarray | None = None

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = range_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)
        return self._hashes

    def sequences(self, starts: np.ndarray, ends: np.ndarray, second: bool = False) -> np.ndarray:
        """Hashes of the word sequences ``[start, end)``; ``second`` gives an independent hash."""
        return range_hashes(self.hashes | np.uint64(1), starts, ends, _SECOND_BASE) if second else \
            range_hashes(self.hashes, starts, ends, _WORD_BASE)

    def windows(self, size: int, second: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all windows of ``size`` words inside one text."""
        at = np.arange(max(0, len(self.starts) - size + 1))
        at = at[self.owner[at] == self.owner[at + size - 1]]
        return at, self.sequences(at, at + size, second)

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()


def repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of texts: is an equal item found again in the same text, and before this one?"""
    key = mix(hashes + owner.astype(np.uint64) * np.uint64(_SECOND_BASE))
    _, first, inverse, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    return counts[inverse] > 1, first[inverse] != np.arange(len(key))


def covered(at: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of ``size`` words that starts at one of ``at``."""
    change = np.bincount(at, minlength=n + 1) - np.bincount(at + size, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``lo:hi`` of a string column with their bytes and text boundaries; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    kind = np.dtype(np.int64 if pa.types.is_large_string(column.type) else np.int32)
    _, at, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(at, kind, len(column) + 1, column.offset * kind.itemsize).astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + BLOCK_BYTES, "right")) - 1)
        yield lo, hi, content[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def word_blocks(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    for lo, hi, data, bounds in text_blocks(column):
        yield lo, hi, Words(data, bounds, lower)


def lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """An Arrow list column from all values end to end and the length of each list."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values))
