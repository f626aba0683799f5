"""Words of a text and 64-bit hashes of runs of consecutive words.

Words are the pieces between ASCII white space (space, tab to carriage
return), unchanged.  A run's hash depends only on its words, so equal runs in
different texts hash alike, whatever white space separated them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = " \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _grow(length: int) -> None:
    """Make the tables of the base's powers and their inverses cover ``length`` bytes."""
    global _powers, _inverses
    if len(_powers) < length:
        size = max(1 << 16, 1 << (length - 1).bit_length())
        steps = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], dtype=np.uint64)
        steps[:, 0] = 1
        _powers, _inverses = np.cumprod(steps, axis=1)


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of one text (UTF-8 bytes) with prefix sums over their bytes."""

    def __init__(self, text: str | bytes):
        self.words = (text.encode() if isinstance(text, str) else text).split()
        data = np.frombuffer(b" ".join([*self.words, b""]), dtype=np.uint8)
        _grow(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(data.astype(np.uint64) * _powers[: len(data)], out=self._sums[1:])
        self._bounds = np.concatenate([[0], np.flatnonzero(data == 32) + 1])
        #: The first byte of each word.
        self.initials = data[self._bounds[:-1]]
        #: The last two bytes of each word as one number, a space before a single byte.
        self.endings = data[self._bounds[1:] - 3] * np.uint16(256) + data[self._bounds[1:] - 2]

    def __len__(self) -> int:
        return len(self.words)

    def hashes(self, size: int) -> np.ndarray:
        """Hash (uint64) of every run of ``size`` words, by the run's first word."""
        count = max(0, len(self.words) - size + 1)
        start, end = self._bounds[:count], self._bounds[size : size + count]
        return _mix((self._sums[end] - self._sums[start]) * _inverses[start])


def covered(starts: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a run of ``size`` words that begins at one of ``starts``."""
    edges = np.zeros(count + size + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges)[:count] > 0


def _sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` consecutive values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def winnow(values: np.ndarray, size: int) -> np.ndarray:
    """Positions holding the least value of some ``size`` consecutive ones, all of them on ties.

    Two texts that share ``size`` consecutive values share a position chosen in both.
    """
    if len(values) < size:
        return np.zeros(0, dtype=np.int64)
    least = _sliding(np.minimum, values, size)
    edge = np.zeros(size - 1, dtype=values.dtype)
    return np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), size) == values)


def strings(column: pa.Array, rows: int = 256) -> Iterator[str]:
    """The column's strings, a null as the empty one, made a few rows at a time."""
    for at in range(0, len(column), rows):
        for text in column.slice(at, rows).to_pylist():
            yield text or ""
