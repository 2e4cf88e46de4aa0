"""Cut texts at places no tokenizer rule looks across, and look up each distinct piece once.

A cut lies before a single space or line feed between two characters that aren't white space. Byte-level
split patterns start a new match there whatever stands before, so the tokens of a text are the tokens of
its pieces, one after the other. Most pieces are single words, which repeat.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from rillet.llm.arrays import SLICE_BYTES, mix, powers

#: Distinct pieces a task remembers between batches.
REMEMBERED = 800_000

_ASCII_SPACE = np.zeros(256, bool)
_ASCII_SPACE[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] = True
#: First bytes of the characters that include the white space beyond ASCII.
_WIDE_LEAD = np.zeros(256, bool)
_WIDE_LEAD[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def _space_ends(data: np.ndarray) -> np.ndarray:
    """Whether a white-space character ends at each byte (U+0085, A0, 1680, 2000-200A, 2028, 2029, 202F, 205F, 3000)."""
    ends = _ASCII_SPACE[data]
    for lead in np.flatnonzero(_WIDE_LEAD[data]):
        char = data[lead : lead + 3].tobytes()
        size = 2 if char[:1] == b"\xc2" else 3
        if char[:size].decode("utf-8", "replace").isspace() and lead + size <= len(data):
            ends[lead + size - 1] = True
    return ends


def cut(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start of every piece of the texts, with the end of the data last; each text with bytes starts a piece."""
    starts = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        after = ~_ASCII_SPACE[data[2:]] & ~_WIDE_LEAD[data[2:]]
        starts[1 : len(data) - 1] = ((data[1:-1] == 0x20) | (data[1:-1] == 0x0A)) & ~_space_ends(data)[:-2] & after
    starts[offsets] = True
    return np.flatnonzero(starts)


def _hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of every piece; the length takes part, and bytes count from one, so zero bytes matter."""
    out = np.empty(len(starts) - 1, np.uint64)
    at = 0
    while at < len(out):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + SLICE_BYTES, "right")) - 1)
        part, low = data[starts[at] : starts[end]], starts[at : end + 1] - starts[at]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers("base", len(part)), out=sums[1:])
        out[at:end] = mix((sums[low[1:]] - sums[low[:-1]]) * powers("inverse", len(part) + 1)[low[:-1]])
        at = end
    return out


class PieceTable:
    """Integer lists by piece, computed once for each distinct piece by ``look_up(list of bytes)``.

    ``look_up`` returns one flat array and the lists' len + 1 offsets in it.
    """

    def __init__(self, look_up: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.look_up = look_up
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.values = np.zeros(0, np.int64)

    def rows(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each piece in order the row of its list, and where each text's pieces begin (len + 1 numbers)."""
        starts = cut(data, offsets)
        keys, first, which = np.unique(_hashes(data, starts), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        found = np.searchsorted(self.keys, keys)
        known = found < len(self.keys)
        known[known] = self.keys[found[known]] == keys[known]
        fresh = np.flatnonzero(~known)
        if len(fresh):
            raw = data.tobytes()
            values, cuts = self.look_up([raw[starts[i] : starts[i + 1]] for i in first[fresh]])
            order = np.argsort(merged := np.concatenate([self.keys, keys[fresh]]), kind="stable")
            self.at = np.concatenate([self.at, cuts[:-1] + len(self.values)])[order]
            self.size = np.concatenate([self.size, np.diff(cuts)])[order]
            self.keys, self.values = merged[order], np.concatenate([self.values, values])
            found = np.searchsorted(self.keys, keys)
        return found[which], np.searchsorted(starts[:-1], offsets)

    def lists(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of these rows joined in order, and each row's len + 1 offsets in the result."""
        cuts = np.concatenate([[0], np.cumsum(self.size[rows])])
        return self.values[np.repeat(self.at[rows] - cuts[:-1], self.size[rows]) + np.arange(cuts[-1])], cuts
