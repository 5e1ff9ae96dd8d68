"""SentencePiece encoding and decoding of texts of any length in bounded memory.

The encoder is a Viterbi search over piece boundaries. A piece may follow
another only if byte-pair merging would leave the two apart, which makes the
surviving path the library's own segmentation. Only boundaries within the
longest piece's reach can still be extended; as soon as the paths of all of
them meet in one boundary, everything before it is final and is given out.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cragpulse.llm.text_bytes import TOKEN_GROUP_BYTES, byte_groups, texts_of
from cragpulse.llm.tokenizing import PieceMemo, distinct_pieces

#: How the model writes a space.
SPACE_MARK = "▁"


_ONE = (1,)


class Remembered(dict):
    """A mapping that works out each value when it is first asked for."""

    def __init__(self, compute: Callable[[Any], Any]) -> None:
        self._compute = compute

    def __missing__(self, key: Any) -> Any:
        self[key] = value = self._compute(key)
        return value


class PieceModel:
    """Vocabulary of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = {i: int(self.names[i][3:5], 16) for i in range(len(self.names)) if model.is_byte(i)}
        self.byte_ids = {value: i for i, value in self.bytes.items()}
        special = {i for i in range(len(self.names)) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.ids = {name: i for i, name in enumerate(self.names) if i not in self.bytes and i not in special}
        self._scores = {name: model.get_score(i) for name, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        sizes: dict[str, set[int]] = {}
        for name in self.ids:
            if len(name) > 1:
                sizes.setdefault(name[-2:], set()).add(len(name))
        #: Lengths of the pieces that end in two given characters, longest first, and the last character alone.
        self._sizes = {end: (*sorted(found, reverse=True), 1) for end, found in sizes.items()}
        self._raw = [
            bytes([self.bytes[i]]) if i in self.bytes else name.replace(SPACE_MARK, " ").encode()
            for i, name in enumerate(self.names)
        ]
        self.usable: dict[str, bool] = Remembered(self._usable)
        self.apart: dict[tuple[str | None, str], bool] = Remembered(self._left_apart)

    def _merged(self, text: str) -> list[str]:
        """The pieces that merging the best-scored neighbours first ends with; for short strings."""
        parts, score_of = list(text), self._scores.get
        while True:
            best, place = None, 0
            for k in range(len(parts) - 1):
                score = score_of(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, place = score, k
            if best is None:
                return parts
            parts[place : place + 2] = [parts[place] + parts[place + 1]]

    def _usable(self, piece: str) -> bool:
        """Whether merging ever makes this piece of the vocabulary."""
        return self._merged(piece) == [piece]

    def _left_apart(self, pair: tuple[str | None, str]) -> bool:
        """Whether merging leaves two neighbouring pieces as they are; nothing precedes a text's first."""
        return pair[0] is None or self._merged(pair[0] + pair[1]) == list(pair)

    def segment(self, chunks: Iterable[str]) -> Iterator[str]:
        """Pieces of a text that arrives in chunks, each as soon as it is final."""
        window, base, done = "", 0, 0  # characters from position ``base`` on; pieces up to ``done`` are out
        last: dict[int, str | None] = {0: None}  # the piece that ends at each boundary
        at, char = 0, ""
        ids, sizes_of, usable, apart, reach = self.ids, self._sizes.get, self.usable, self.apart, 2 * self.longest
        for chunk in chunks:
            window += chunk
            for following in chunk:
                at += 1
                for size in sizes_of(char + following, _ONE):
                    start = at - size
                    if start in last:
                        piece = window[start - base : at - base]
                        if (size == 1 or piece in ids and usable[piece]) and apart[last[start], piece]:
                            last[at] = piece
                            break
                char = following
                if at - done >= reach:
                    settled = self._meeting(last, at)
                    yield from self._path(last, done, settled)
                    last = {k: piece for k, piece in last.items() if k >= settled}
                    window, base, done = window[settled - base :], settled, settled
        yield from self._path(last, done, at)

    def _meeting(self, last: dict[int, str | None], at: int) -> int:
        """The last boundary on the paths of all boundaries that a coming piece can start from."""
        alive = {k for k in range(at - self.longest + 1, at + 1) if k in last}
        while len(alive) > 1:
            latest = max(alive)
            alive.remove(latest)
            alive.add(latest - len(last[latest]))
        return alive.pop()

    @staticmethod
    def _path(last: dict[int, str | None] | list[str | None], start: int, end: int) -> list[str]:
        pieces = []
        while end > start:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def segment_words(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Pieces of each of many short texts in sorted order: boundaries within a shared start are found once."""
        ids, sizes_of, usable, apart = self.ids, self._sizes.get, self.usable, self.apart
        before, last = "", [None]  # the piece that ends at each boundary, "" where none can
        for word in words:
            same = 0
            for one, other in zip(before, word):
                if one != other:
                    break
                same += 1
            del last[same + 1 :]
            for at in range(same + 1, len(word) + 1):
                ending = ""
                for size in sizes_of(word[at - 2 : at], _ONE) if at > 1 else _ONE:
                    if size <= at and last[at - size] != "":
                        piece = word[at - size : at]
                        if (size == 1 or piece in ids and usable[piece]) and apart[last[at - size], piece]:
                            ending = piece
                            break
                last.append(ending)
            yield self._path(last, 0, len(word))
            before = word

    def _ids(self, pieces: Iterable[str]) -> bytes:
        """Ids of pieces as 32-bit integers; characters outside the vocabulary become their bytes."""
        known, found = self.ids, array("i")
        for piece in pieces:
            if piece in known:
                found.append(known[piece])
            else:
                found.extend([self.byte_ids[b] for b in piece.encode()])
        return found.tobytes()

    def encode_parts(self, texts: list[str]) -> list[bytes]:
        """Ids of stretches of text, each as 32-bit integers."""
        marked = [text.replace(" ", SPACE_MARK) for text in texts]
        short = sorted({text for text in marked if len(text) <= 2 * self.longest})
        known = {text: self._ids(pieces) for text, pieces in zip(short, self.segment_words(short))}
        return [known[text] if text in known else self._ids(self.segment([text])) for text in marked]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids from ``encode``: without the space that encoding puts first."""
        raw = self._raw
        return b"".join([raw[i] for i in ids]).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def load_pieces(path: str) -> tuple[PieceModel, PieceMemo]:
    """The model and its memo of encoded words, once per worker."""
    model = PieceModel(path)
    return model, PieceMemo(model.encode_parts)


def encode_texts(texts: pa.Array, path: str) -> list[np.ndarray]:
    """Ids of each text, after the space that the model expects before a first word."""
    _, memo = load_pieces(path)
    space, empty = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    spaced = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, empty), empty, space), texts, empty)
    distinct, places, firsts = distinct_pieces(spaced)
    encoded = memo(distinct)
    return [
        np.frombuffer(b"".join([encoded[k] for k in places[a:b]]), np.int32)
        for a, b in zip(firsts[:-1], firsts[1:], strict=True)
    ]


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, piece ids of each whole text, and whether decoding them gives the text back.

    A null or empty text has no piece. Every row yields one row, repeated rows
    and null ids included. Only a text with the space mark itself (U+2581)
    isn't restored: the model can't tell it from a space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in byte_groups(texts_of(batch.column(1)), TOKEN_GROUP_BYTES):
                model, _ = load_pieces(model_file)
                ids = encode_texts(texts, model_file)
                restored = [model.decode(i.tolist()) == t.as_py() for i, t in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(ids, pa.list_(pa.int32())), pa.array(restored)],
                    names=[id_col, "ids", "restored"],
                )

    rows = docs.select(F.col(id_col), F.col(text_col))
    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, ids array<int>, restored boolean")
