"""Vectorised word splitting and hashing over Arrow text columns.

Inside a task a text column is one run of UTF-8 bytes with row offsets.  The
helpers here split and hash all words of such a run with NumPy, so the cost is
a few nanoseconds a byte and no Python object is made per word.  A word is a
run of bytes other than space and the control characters 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# A run of bytes of one class is a word; class 0 separates words.
WORDS = np.ones(256, np.uint8)
WORDS[[0x20, *range(0x09, 0x0E)]] = 0
# As above, with ASCII punctuation and symbols as words of their own.
WORDS_AND_SYMBOLS = WORDS.copy()
WORDS_AND_SYMBOLS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2

# Odd 64-bit multipliers; arithmetic wraps at 64 bits.
_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_ROLL = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_ROLL)
    x = (x ^ (x >> np.uint64(29))) * _MULTIPLY
    return x ^ (x >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text; a longer text stays whole."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its row offsets into them; a null text counts as empty."""
    values = column.fill_null(b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = values.buffers()
    offsets = np.frombuffer(at, np.int64)[values.offset : values.offset + len(values) + 1]
    used = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return used, offsets - offsets[0]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and each row's bounds in those arrays."""
    of = classes[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = of[1:] != of[:-1]
    change[offsets] = True
    starts = np.flatnonzero(change[:-1] & (of > 0))
    return starts, np.flatnonzero(change[1:] & (of > 0)) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    length = ends - starts
    out = mix(length.astype(np.uint64) + _MULTIPLY)
    rows, done = np.arange(len(starts)), 0
    while len(rows):
        rest = length[rows] - done
        chunk = eight[starts[rows] + done]
        short = rest < 8
        chunk[short] &= (np.uint64(1) << (rest[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        out[rows] = mix(out[rows] * _MULTIPLY ^ chunk)
        rows, done = rows[rest > 8], done + 8
    return out


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the rolling multiplier."""
    steps = np.full(n, _ROLL, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def inverse_powers(n: int) -> np.ndarray:
    steps = np.full(n, pow(_ROLL, -1, 1 << 64), np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class SequenceHasher:
    """Hashes of any runs of consecutive words, from one pass over their word hashes."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers(len(hashes)), out=self._sums[1:])
        self._back = inverse_powers(len(hashes) + 1)

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash of the ``lengths`` words from each start; equal word sequences hash equally."""
        sums = self._sums[starts + lengths] - self._sums[starts]
        return mix(sums * self._back[starts] + np.asarray(lengths, np.uint64) * _MULTIPLY)


def leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the smallest value in each window of ``width``, the leftmost among equals."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    best, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        covered += step
    return best
