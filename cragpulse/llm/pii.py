"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain identifiers are found in the text as it stands. Disguised ones are found
in a normalised text: look-alike letters and digits, spelled digits and
"name at host dot org" are rewritten by small transducers that remember where
each piece came from, so a find maps back to the source characters.

All scans take time in proportion to the text, long runs of digits or letters
included.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_NUMERIC = re.compile(r"[0-9][0-9 .-]*")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) hold data of a kind; plain: without undoing a disguise."""

    kind: str
    start: int
    end: int
    plain: bool


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            free = host.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _passes_luhn(digits: list[str]) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _numbers(text: str) -> Iterator[tuple[str, int, int]]:
    for region in _NUMERIC.finditer(text):
        if region.end() - region.start() < 7:
            continue
        for m in _IP.finditer(text, *region.span()):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
                yield "ip", *m.span()
        for m in _CARD.finditer(text, *region.span()):
            if m.end() - m.start() >= 16:
                digits = _DIGIT.findall(m[0])
                if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                    yield "card", *m.span()


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers of each kind as they stand, leftmost first and without overlap within a kind."""
    found = [("email", *span) for span in _emails(text)]
    found += _numbers(text)
    for m in _PHONE.finditer(text):
        if 8 <= len(_DIGIT.findall(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


#: Letters and digits that look like the ASCII ones below them.
LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧον",
    "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXov",
) | {code: code - 0xFEE0 for code in range(0xFF01, 0xFF5F)}
_FOREIGN = re.compile("[\u0370-\uffff]")
_ASCII_LOWER = {code: code + 32 for code in range(0x41, 0x5B)}

SPELLED = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789", strict=True))
_WORD = "(?:" + "|".join(SPELLED) + ")"
_SPELLED_RUN = re.compile(rf"(?<![a-z])(?:plus[ -]+)?(?:{_WORD}[ ,-]+){{7,}}{_WORD}(?![a-z])")
_SPELLED_PART = re.compile(rf"plus|{_WORD}|[ ,-]+")

# Each begins at the first space of a run, so that long runs are read once.
_BRACKETED = r"(?<! ) *+[\[({{] *+{} *+[\])}}] *+"
_DOT = rf"(?:(?<! ) ++dot ++|{_BRACKETED.format('dot')})"
_BRACKETED_AT = re.compile(_BRACKETED.format("at"))
_SPOKEN_HOST = re.compile(rf"((?<! ) ++at ++|{_BRACKETED.format('at')}|@)[a-z0-9-]++(?:(?:{_DOT}|\.)[a-z0-9-]++)++")
_SPOKEN_DOT = re.compile(_DOT)

_NUMBER = rf"(?:[0-9]++|{_WORD}(?![a-z0-9]))"
_MIXED_RUN = re.compile(rf"(?<![a-z0-9])(?:\+|plus[ -]++)?{_NUMBER}(?:(?:{_DOT}|[ ,().-]++){_NUMBER})++")
_MIXED_PART = re.compile(rf"(?P<word>plus[ -]++|{_WORD})|(?P<digits>\+?[0-9]++)|(?P<dot>{_DOT})|[ ,().-]++")


def _local_dots(text: str, dots: dict[int, int], free: int, at: int) -> list[tuple[int, int]]:
    """Spelled dots in the name that ends at ``at`` and begins at ``free`` or later; ``dots`` has starts by end."""
    found, start = [], at
    while True:
        end = start
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        dot = dots.get(start, -1)
        if start == end or dot <= free or text[dot - 1] not in _LOCAL:
            return found
        found.append((dot, start))
        start = dot


def _address_rewrites(text: str) -> Iterator[tuple[int, int, str]]:
    """What stands for "@" and "." in addresses. A bare "at" counts only beside a dot that is spelled out."""
    dots = {m.end(): m.start() for m in _SPOKEN_DOT.finditer(text)} if "dot" in text else {}
    if not dots and not _BRACKETED_AT.search(text):
        return
    free = 0
    for m in _SPOKEN_HOST.finditer(text):
        local = _local_dots(text, dots, free, m.start())
        host = [d.span() for d in _SPOKEN_DOT.finditer(text, m.end(1), m.end())] if dots else []
        # "the dot product at example.com" is no address, but brackets leave no doubt.
        if host or m[1].strip(" ") != "at" or any(text[a:b].strip(" ") != "dot" for a, b in local):
            yield *m.span(1), "@"
            yield from ((*dot, ".") for dot in (*local, *host))
        free = m.end()


def _number_rewrites(run: str) -> list[tuple[int, int, str]]:
    """What the number words and spelled dots of a run stand for; none if it has only digits.

    Words that follow each other make one number. A gap between a word and
    digits becomes a single space, and one between digits stays.
    """
    found, parts = [], list(_MIXED_PART.finditer(run))
    for k, part in enumerate(parts):
        if part["word"]:
            found.append((*part.span(), SPELLED.get(part[0], "+")))
        elif part["dot"]:
            found.append((*part.span(), "."))
        elif not part["digits"] and "." not in part[0]:
            words = bool(parts[k - 1]["word"]) + bool(parts[k + 1]["word"])
            if words:
                found.append((*part.span(), "" if words == 2 else " "))
    return found


def _lowered(text: str) -> str:
    lower = text.lower()
    return lower if len(lower) == len(text) else text.translate(_ASCII_LOWER)  # some letters grow


def _rewrites(lower: str) -> list[tuple[int, int, str]]:
    """Disjoint source ranges, in order, with what each stands for."""
    found = list(_address_rewrites(lower))
    for m in _SPELLED_RUN.finditer(lower):
        for part in _SPELLED_PART.finditer(lower, *m.span()):
            found.append((*part.span(), "+" if part[0] == "plus" else SPELLED.get(part[0], "")))
    return sorted(found)


def _rewritten_spans(text: str, rewrites: list[tuple[int, int, str]]) -> list[tuple[str, int, int]]:
    """Identifiers in the text after the rewrites, as characters of the text before."""
    # Each stretch of the normalised text, with where it starts there and in the source.
    parts, out_at, source_at, length, done = [], [], [], 0, 0
    for start, end, new in [*rewrites, (len(text), len(text), "")]:
        for piece, source in ((text[done:start], done), (new, start)):
            if piece:
                parts.append(piece)
                out_at.append(length)
                source_at.append(source)
                length += len(piece)
        done = end

    def source(at: int) -> int:
        k = bisect_right(out_at, at) - 1
        return source_at[k] + at - out_at[k]

    ends = {start: end for start, end, _ in rewrites}

    def source_end(last: int) -> int:
        at = source(last)
        return ends.get(at, at + 1)

    return [(kind, source(a), source_end(b - 1)) for kind, a, b in plain_spans("".join(parts))]


def disguised_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers that show once disguises are undone, as source characters."""
    plain = text.translate(LOOKALIKES) if _FOREIGN.search(text) else text
    lower = _lowered(plain)
    rewrites = _rewrites(lower)
    found = _rewritten_spans(plain, rewrites) if rewrites or plain != text else []
    # Runs that mix words and digits are read on their own: digits beside a number in words may not belong to it.
    for m in _MIXED_RUN.finditer(lower):
        if m.end() - m.start() >= 7 and (numbers := _number_rewrites(m[0])):
            found += [(kind, m.start() + a, m.start() + b) for kind, a, b in _rewritten_spans(m[0], numbers)]
    return found


def find_spans(text: str | None) -> list[Span]:
    """All spans, by kind and start. Disguised finds are added where they reach beyond the others of their kind."""
    if not text:
        return []
    found = [Span(*s, True) for s in plain_spans(text)]
    disguised = sorted(disguised_spans(text), key=lambda s: (s[1], -s[2]))
    for kind in KINDS:
        plain, reached = sorted((s.start, s.end) for s in found if s.kind == kind), 0
        for _, start, end in (s for s in disguised if s[0] == kind):
            # The last plain span that begins no later than this one is the only one that can hold it.
            k = bisect_right(plain, (start, len(text))) - 1
            if end > reached and (k < 0 or plain[k][1] < end):
                found.append(Span(kind, start, end, False))
                reached = end
    return sorted(found, key=lambda s: (KINDS.index(s.kind), s.start))


def masked(text: str | None) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans count as the first."""
    if not text:
        return text
    parts, done = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            parts += [text[done : span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]]) if parts else text


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))


def pii_spans(text: Column) -> Column:
    """Array of (kind, start, end, plain) for each text; empty for a null or empty one."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,plain:boolean>>")
    def find(column: pa.Array) -> pa.Array:
        return pa.array([[s._asdict() for s in find_spans(value.as_py())] for value in column], _SPANS)

    return find.asNondeterministic()(text)  # keeps Spark from running it again for each use


def mask_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in the text column replaced; null stays null, other columns as they are."""

    @F.arrow_udf("string")
    def mask(column: pa.Array) -> pa.Array:
        return pa.array([masked(value.as_py()) for value in column], pa.string())

    return docs.withColumn(text_col, mask(F.col(text_col)))
