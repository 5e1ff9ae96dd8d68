"""Word shingles of texts as sorted sets of 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cragpulse.llm.text_bytes import SPACE, RunHasher, mixed, raw_bytes, runs

#: Words in a shingle.
WORDS = 5

_STEP = 0xD6E8FEB86659FD93


def shingle_sets(texts: pa.Array, hasher: RunHasher, words: int = WORDS) -> list[np.ndarray]:
    """For each text its distinct shingles, sorted.

    A word is a run without ASCII white space, A-Z taken as lower case. A text
    of fewer words is one shingle; a text without words has none.
    """
    data, bounds = raw_bytes(texts)
    starts, ends = runs((~SPACE[data]).view(np.uint8), bounds)
    hashes = hasher(data, starts, ends, lower=True)
    firsts = np.searchsorted(starts, bounds)
    total = len(hashes) - words + 1
    spans = np.zeros(max(total, 0), np.uint64)
    for k in range(words if total > 0 else 0):
        spans *= np.uint64(_STEP)
        spans += hashes[k : k + total]
    spans = mixed(spans)
    found = []
    for first, stop in zip(firsts[:-1], firsts[1:], strict=True):
        if stop - first >= words:
            found.append(np.unique(spans[first : stop - words + 1]))
        elif stop > first:
            value = np.uint64(stop - first)
            for h in hashes[first:stop]:
                value = np.uint64((int(value) * _STEP + int(h)) % 2**64)
            found.append(mixed(np.array([value], np.uint64)))
        else:
            found.append(np.zeros(0, np.uint64))
    return found
