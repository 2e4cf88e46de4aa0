"""Vectorised word splitting and hashing over Arrow text columns.

Texts are handled as UTF-8 bytes. A word is a maximal run of bytes other than space and the control
characters 0x09 to 0x0D. Word hashes are 64-bit polynomial hashes, finished with a bit mixer; equal
words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; the temporary arrays take about 50 times as much memory.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def powers(kind: str, n: int) -> np.ndarray:
    """The first n powers, modulo 2**64, of the hash base or of its inverse."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "base" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word; one-to-one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive values, by doubling the run length."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    done, have, part, length = None, 0, values, 1
    while True:
        if size & length:
            done = part if done is None else done[: len(values) - have - length + 1] * np.uint64(pow(_BASE, length, 1 << 64)) + part[have : have + len(values) - have - length + 1]
            have += length
        if have == size:
            return mix(done[: len(values) - size + 1])
        part = part[:-length] * np.uint64(pow(_BASE, length, 1 << 64)) + part[length:]
        length *= 2


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, one text after the other, and the texts' len + 1 offsets; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts (first, end) that hold `most` bytes together, or a single longer text."""
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, end
        first = end


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """Hash words that lie in `data`, a piece that fits the slice size unless one word is longer."""
    values = (_LOWER[data] if lower else data).astype(np.uint64)
    values += np.uint64(1)
    values *= powers("base", len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers("inverse", len(data) + 1)[starts])


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of texts as (start byte, end byte, hash), and where each text's words begin (len + 1 numbers)."""
    inside = ~_SPACE[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        end = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
        low = starts[at]
        hashes[at:end] = _word_hashes(data[low : ends[end - 1]], starts[at:end] - low, ends[at:end] - low, lower)
        at = end
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def whole_windows(texts: np.ndarray, size: int) -> np.ndarray:
    """Whether each element starts a run of `size` elements that ends in the same text."""
    change = np.zeros(texts[-1] + 1, np.int8)
    full = np.diff(texts) >= size
    change[texts[:-1][full]] += 1
    change[texts[1:][full] - size + 1] -= 1
    return np.cumsum(change[:-1], dtype=np.int8) > 0
