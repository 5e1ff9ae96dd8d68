"""Batch tokenisation inside Arrow functions, with equal pieces encoded once.

A text is cut where the tokenizer can be restarted without changing its
output (see ``text_bytes.restart_points``), so a long text never reaches the
tokenizer whole. Pieces repeat a lot in natural text; a bounded memo of each
Python worker keeps their encodings.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Collection, Sequence
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa

from cragpulse.llm.text_bytes import pieces, raw_bytes, restart_points

#: Rough bound on the memory that one memo may take.
MEMO_BYTES = 192 << 20
_ENTRY_BYTES = 200

#: Pieces given to a tokenizer at once; its own results take far more memory than the values kept.
_AT_ONCE = 4096

#: Hash slots by which a memo knows the pieces that it has met.
_MET_SLOTS = 1 << 22


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Any:
    """The tokenizer of a ``.json`` file, once per worker and without threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceMemo:
    """Remembers the values of pieces; when full, it keeps only those wanted again just then.

    With ``repeats_only`` a piece is remembered from its second batch on. That
    suits cheap values: most pieces are wanted once, and they take no memory.
    """

    def __init__(
        self, compute: Callable[[list[str]], Sequence[Any]], limit: int = MEMO_BYTES, repeats_only: bool = False
    ) -> None:
        self._compute, self._limit = compute, limit
        self._values: dict[str, Any] = {}
        self._size = 0
        self._met = bytearray(_MET_SLOTS) if repeats_only else None

    def __call__(self, wanted: list[str]) -> list[Any]:
        if self._size > self._limit:
            self._values = {piece: self._values[piece] for piece in wanted if piece in self._values}
            self._size = _memo_size(self._values)
            self._met = self._met and bytearray(_MET_SLOTS)
        found = list(map(self._values.get, wanted))
        new = [k for k, value in enumerate(found) if value is None]
        for start in range(0, len(new), _AT_ONCE):
            part = new[start : start + _AT_ONCE]
            for k, value in zip(part, self._compute([wanted[k] for k in part]), strict=True):
                found[k] = value
        kept = {wanted[k]: found[k] for k in new if self._met is None or self._met_before(wanted[k])}
        self._values.update(kept)
        self._size += _memo_size(kept)
        return found

    def _met_before(self, piece: str) -> bool:
        """Whether a piece (or, rarely, another with its hash) was asked about before."""
        slot = hash(piece) % _MET_SLOTS
        before, self._met[slot] = self._met[slot], 1
        return bool(before)


def _memo_size(strings: Collection[str]) -> int:
    return 2 * sum(map(len, strings)) + _ENTRY_BYTES * len(strings)


def distinct_pieces(texts: pa.Array, at_marks: bool = False) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pieces of the texts, the piece at each place, and each text's first place (and the end)."""
    data, bounds = raw_bytes(texts)
    cuts = restart_points(data, bounds, at_marks)
    coded = pieces(data, cuts).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.searchsorted(cuts, bounds)


@lru_cache(maxsize=2)
def _length_memo(path: str) -> PieceMemo:
    tokenizer = load_tokenizer(path)
    return PieceMemo(
        lambda new: [len(e) for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)], repeats_only=True
    )


@lru_cache(maxsize=2)
def _id_memo(path: str) -> PieceMemo:
    tokenizer = load_tokenizer(path)
    return PieceMemo(
        lambda new: [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)],
        repeats_only=True,
    )


def token_lengths(texts: pa.Array, path: str) -> np.ndarray:
    """Number of tokens of each text."""
    distinct, places, firsts = distinct_pieces(texts, at_marks=True)
    lengths = np.array(_length_memo(path)(distinct), np.int64)
    total = np.concatenate([[0], np.cumsum(lengths[places])])
    return total[firsts[1:]] - total[firsts[:-1]]


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of the texts in order, and where each text's ids start (and the last end)."""
    distinct, places, firsts = distinct_pieces(texts, at_marks=True)
    encoded = _id_memo(path)(distinct)
    lengths = np.array([len(ids) for ids in encoded], np.int64) // 4
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(lengths) else np.zeros(0, np.int64)
    flat = np.frombuffer(b"".join(encoded), np.uint32)
    ends = np.concatenate([[0], np.cumsum(lengths[places])])
    at = np.arange(ends[-1]) + np.repeat(starts[places] - ends[:-1], lengths[places])
    return flat[at], ends[firsts]
