"""Vectorised work on the UTF-8 bytes of Arrow string arrays.

Operators on text run inside Arrow functions. These helpers let them treat a
batch of texts as one byte array: cut it into words, hash every word, or cut
it where a tokenizer may be started afresh, without a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about so many bytes, which bounds a task's memory:
#: hashing takes some fifty bytes for each byte of a group.
GROUP_BYTES = 1 << 18

#: Tokenizers take less, and gain from repeats within a group.
TOKEN_GROUP_BYTES = 4 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_BYTE_VALUES = np.random.default_rng(20240607).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def texts_of(column: pa.Array) -> pa.Array:
    """The column as strings with 64-bit offsets, null as the empty text."""
    return column.cast(pa.large_string()).fill_null("")


def byte_groups(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``size`` bytes with their first row; a longer text stands alone."""
    offsets = _offsets(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, texts.slice(start, stop - start)
        start = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts as one array, and where each text starts (and the last ends)."""
    offsets = _offsets(texts)
    buffer = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(kinds: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal non-zero kinds that does not cross a text's bound."""
    if not len(kinds):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    fresh = np.empty(len(kinds), bool)
    fresh[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=fresh[1:])
    fresh[bounds[:-1][bounds[:-1] < len(kinds)]] = True
    edges = np.append(np.flatnonzero(fresh), len(kinds))
    filled = kinds[edges[:-1]] != 0
    return edges[:-1][filled], edges[1:][filled]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


class RunHasher:
    """Hashes many byte runs at once by differences of a prefix polynomial modulo 2**64."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _reach(self, size: int) -> None:
        if len(self._powers) < size:
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        if not len(starts):
            return np.zeros(0, np.uint64)
        self._reach(len(data) + 1)
        table = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
        prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * self._powers[: len(data)], out=prefix[1:])
        return mixed((prefix[ends] - prefix[starts]) * self._inverses[starts])


#: Marks that such tokenizers part from letters and that occur in no special token.
MARKS = np.zeros(256, bool)
MARKS[list(b",.;:!?")] = True

LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def restart_points(data: np.ndarray, bounds: np.ndarray, at_marks: bool = False) -> np.ndarray:
    """Offsets at which tokenizers that never join a character to following white space can restart.

    These are the bounds of the texts and each ASCII white space that follows
    a character which surely isn't white space (a visible ASCII character or
    one of two bytes from U+00C0). With ``at_marks``, for tokenizers that first
    part runs of letters from other characters, also each of ``MARKS`` that
    follows an ASCII letter.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    spaces = np.flatnonzero(SPACE[data])
    spaces = spaces[spaces > 1]
    before, ahead = data[spaces - 1], data[spaces - 2]
    visible = (before > 0x20) & (before < 0x7F) | (before >= 0x80) & (ahead >= 0xC3) & (ahead <= 0xDF)
    cut[spaces[visible]] = True
    if at_marks:
        marks = np.flatnonzero(MARKS[data[1:]]) + 1
        cut[marks[LETTERS[data[marks - 1]]]] = True
    return np.flatnonzero(cut)


def pieces(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The strings between successive cuts."""
    return pa.Array.from_buffers(
        pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    )
