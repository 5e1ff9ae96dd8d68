"""Document fingerprints from prefix polynomial hashes.

The hash of every prefix of a text, modulo two primes, gives the hash of any
span by one subtraction. So spans can be compared anywhere in constant time,
the longest common extension from two places takes a binary search, and a
fingerprint can keep the smallest hashes of all spans of one length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cragpulse.llm.text_bytes import mixed

#: Characters in a span, and how many of the smallest span hashes a fingerprint keeps.
SPAN, KEPT = 24, 64

_PRIMES = (2**31 - 1, 2**31 - 19)
_BASES = (1_103_515_245, 1_664_525_011)


class _Powers:
    """Powers of a base and of its inverse modulo a prime, grown by doubling."""

    def __init__(self, base: int, prime: int) -> None:
        self.prime = np.uint64(prime)
        self.steps = (base, pow(base, -1, prime))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def reach(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.tables[0]) < size:
            for k, base in enumerate(self.steps):
                table = self.tables[k]
                self.tables[k] = np.concatenate([table, table * np.uint64(pow(base, len(table), int(self.prime))) % self.prime])
        return self.tables[0], self.tables[1]


_POWERS = [_Powers(b, p) for b, p in zip(_BASES, _PRIMES, strict=True)]


class PrefixHashes:
    """Answers questions on spans of one text, counted in characters."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self._prefixes = []
        for powers in _POWERS:
            rising, _ = powers.reach(self.size + 1)
            prefix = np.zeros(self.size + 1, np.uint64)
            np.cumsum(codes * rising[: self.size] % powers.prime, out=prefix[1:])
            self._prefixes.append(prefix)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of many spans; equal spans have equal hashes wherever they lie."""
        found = np.zeros(len(starts), np.uint64)
        for powers, prefix in zip(_POWERS, self._prefixes, strict=True):
            _, falling = powers.reach(self.size + 1)
            part = (prefix[ends] - prefix[starts]) % powers.prime * falling[starts] % powers.prime
            found = (found << np.uint64(31)) | part
        return found

    def span(self, start: int, end: int) -> int:
        """Hash of one span."""
        found = 0
        for powers, prefix in zip(_POWERS, self._prefixes, strict=True):
            prime, back = int(powers.prime), int(powers.tables[1][start])
            found = found << 31 | (int(prefix[end]) - int(prefix[start])) * back % prime
        return found

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters agree from the two places on."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def _smallest(values: np.ndarray) -> np.ndarray:
    """The ``KEPT`` smallest different values in order; sorts only as many as it needs."""
    taken = 4 * KEPT
    while taken < len(values):
        found = np.unique(np.partition(values, taken)[:taken])
        if len(found) >= KEPT:
            return found[:KEPT]
        taken *= 4  # many repeated spans
    return np.unique(values)[:KEPT]


def fingerprint_of(text: str) -> str:
    """The smallest hashes of all spans of ``SPAN`` characters (a shorter text is one span), in hexadecimal."""
    if not text:
        return ""
    hashes = PrefixHashes(text)
    starts = np.arange(max(1, hashes.size - SPAN + 1))
    values = mixed(hashes.spans(starts, np.minimum(starts + SPAN, hashes.size))) >> np.uint64(32)
    return _smallest(values).astype(">u4").tobytes().hex()


def likeness_of(one: str, other: str) -> float:
    """Estimated share of the spans of two texts that they have in common, from their fingerprints.

    Twice the common spans over all spans of both: 1 for equal texts, about
    two thirds when the last third was exchanged. Two empty texts are equal.
    """
    if one == other:
        return 1.0
    a, b = ({f[k : k + 8] for k in range(0, len(f), 8)} for f in (one, other))
    least = sorted(a | b)[:KEPT]
    overlap = sum(h in a and h in b for h in least) / len(least)
    return 2 * overlap / (1 + overlap)


def fingerprint(text: Column) -> Column:
    """Fingerprint of each whole text; null counts as empty. Equal texts have equal fingerprints."""

    @F.arrow_udf("string")
    def mark(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or "") for t in texts], pa.string())

    return mark.asNondeterministic()(text)  # keeps Spark from running it again for each use


def likeness(one: Column, other: Column) -> Column:
    """Likeness from 0 to 1 of the texts behind two fingerprints."""

    @F.arrow_udf("double")
    def compare(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([likeness_of(a, b) for a, b in zip(ones.to_pylist(), others.to_pylist(), strict=True)], pa.float64())

    return compare(one, other)


def common_start(one: Column, other: Column) -> Column:
    """How many characters two texts share from their start on; null counts as empty."""

    @F.arrow_udf("long")
    def extend(ones: pa.Array, others: pa.Array) -> pa.Array:
        pairs = ((a.as_py() or "", b.as_py() or "") for a, b in zip(ones, others, strict=True))
        return pa.array([PrefixHashes(a).common_extension(0, PrefixHashes(b), 0) for a, b in pairs], pa.int64())

    return extend(one, other)
