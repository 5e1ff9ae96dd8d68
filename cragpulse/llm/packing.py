"""Packing of tokenised documents into training sequences of one length.

Full windows of a long document are sequences of their own. What is left of
each document is shorter than a window, so the whole problem is a histogram
of at most ``window - 1`` lengths. Shallow combinations of two or three
lengths that fill a window exactly are enumerated, non-negative least squares
finds how often to repeat each, and the rounded counts become sequences of
whole remainders. The few remainders left over are laid end to end, longest
first, and cut at each window's end; only the very last sequence is padded.

The histogram and the plan depend on the window alone, not on the number of
documents. A document finds its place from its rank among remainders of its
length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cragpulse.llm.text_bytes import TOKEN_GROUP_BYTES, byte_groups, texts_of
from cragpulse.llm.tokenizing import token_ids
from cragpulse.session import scratch_path

WINDOW = 2048


def combinations(window: int) -> np.ndarray:
    """Rows of three lengths (0: none) that add up to the window: pairs, twins and doubles with their rest."""
    one = np.arange(1, window)
    pairs = np.stack([one, window - one, 0 * one], 1)[: window // 2]
    twins = np.stack([one, one, window - 2 * one], 1)
    doubles = np.stack([one, 2 * one, window - 3 * one], 1)
    found = np.concatenate([pairs, twins[twins[:, 2] > 0], doubles[doubles[:, 2] > 0]])
    return np.unique(np.sort(found, axis=1)[:, ::-1], axis=0)


def repeat_counts(shapes: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative x that makes the lengths used by ``shapes`` repeated x times match the histogram best.

    Accelerated projected gradient on the squared difference.
    """
    size = len(histogram)
    spread = np.bincount(shapes.ravel(), minlength=size)[1:].max(initial=1)
    rate = 1.0 / (9.0 * max(1, spread))
    x = ahead = np.zeros(len(shapes))
    for step in range(1, steps + 1):
        used = np.bincount(shapes.ravel(), np.repeat(ahead, shapes.shape[1]), size)
        error = used - histogram
        error[0] = 0.0
        new = np.maximum(0.0, ahead - rate * error[shapes].sum(axis=1))
        ahead = new + (step - 1) / (step + 2) * (new - x)
        x = new
    return x


@dataclass
class Plan:
    """Places of remainders by length and rank; sorted by ``key`` = length * 2**40 + first rank."""

    window: int
    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    leftover_rank: np.ndarray
    leftover_start: np.ndarray
    whole: int
    sequences: int

    @classmethod
    def of(cls, histogram: np.ndarray, window: int) -> Plan:
        """histogram: how many remainders have each length from 0 to window - 1."""
        left, used = histogram.astype(np.int64).copy(), np.zeros(window, np.int64)
        left[0] = 0
        shapes = combinations(window)
        counts = repeat_counts(shapes, left.astype(float))
        rows, sequence = [], 0
        for k in np.argsort(-counts, kind="stable"):
            lengths, need = np.unique(shapes[k][shapes[k] > 0], return_counts=True)
            times = int(min(round(counts[k]), (left[lengths] // need).min()))
            if times < 1:
                continue
            offset = 0
            for length in shapes[k][shapes[k] > 0]:
                rows.append((length, used[length], sequence, offset))
                used[length] += times
                left[length] -= times
                offset += int(length)
            sequence += times
        rows.sort()
        table = np.array(rows, np.int64).reshape(-1, 4)
        # Longest first, the leftovers form one stream of tokens that is cut at each window's end.
        longest = np.arange(window)[::-1]
        ends = np.cumsum(left[longest] * longest)
        starts = np.zeros(window, np.int64)
        starts[longest] = ends - left[longest] * longest
        return cls(
            window, (table[:, 0] << 40) + table[:, 1], table[:, 2], table[:, 3], used, starts,
            sequence, sequence + -(-int(ends[-1]) // window),
        )

    def place(self, length: int, rank: int) -> list[tuple[int, int, int, int]]:
        """(sequence, offset, from, to) for each part of the rank-th piece of this length."""
        if length == self.window:
            return [(self.sequences + rank, 0, 0, length)]
        if rank < self.leftover_rank[length]:
            row = int(np.searchsorted(self.key, (length << 40) + rank, side="right")) - 1
            first = int(self.key[row]) - (length << 40)
            return [(int(self.sequence[row]) + rank - first, int(self.offset[row]), 0, length)]
        at = int(self.leftover_start[length]) + (rank - int(self.leftover_rank[length])) * length
        sequence, offset = divmod(at, self.window)
        fits = min(length, self.window - offset)
        parts = [(self.whole + sequence, offset, 0, fits)]
        return parts + [(self.whole + sequence + 1, 0, fits, length)] * (fits < length)


def pack(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    A document is its token ids and ``end_id``. Returns the id column, start
    (the document's ids before the piece), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id and offset. Offsets in a
    sequence leave no gap; only the last sequence of leftovers is padded.

    A null or empty text is a document of ``end_id`` alone. Rows that repeat
    are packed each; ids may be null; an empty table yields no piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ranks = TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
        for batch in batches:
            for first, texts in byte_groups(texts_of(batch.column(1)), TOKEN_GROUP_BYTES):
                ids, bounds = token_ids(texts, tokenizer_file)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                rows = []
                for i in range(len(texts)):
                    size = int(bounds[i + 1] - bounds[i])
                    for start in range(0, size, window):
                        length = min(window, size - start)
                        begin = int(bounds[i]) + start
                        rows.append((first + i, size, start, length, int(ranks[length]), ids[begin : begin + length]))
                        ranks[length] += 1
                which, size, start, length, rank, piece = zip(*rows, strict=True)
                narrow = max(int(x.max()) for x in piece) < 2**16
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(which)), pa.array(size, pa.int64()), pa.array(start, pa.int64()),
                        pa.array(length, pa.int32()), pa.array([part] * len(rows), pa.int32()), pa.array(rank, pa.int64()),
                        pa.array([x.astype("<u2" if narrow else "<u4").tobytes() for x in piece], pa.binary()),
                    ],
                    names=["_id", "doc_tokens", "start", "length", "part", "rank", "ids"],
                )

    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = rows.schema[0].dataType.simpleString()
    path = scratch_path(spark, "token_pieces")
    rows.mapInArrow(
        cut, f"_id {id_type}, doc_tokens long, start long, length int, part int, rank long, ids binary"
    ).write.parquet(path)
    saved = spark.read.parquet(path)

    counts = saved.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(window, np.int64)
    for length, n in counts.where(F.col("length") < window).groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    plan = Plan.of(histogram, window)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in (2, 3, 4)]
            which, out = [], []
            for i, (start, length, rank, ids) in enumerate(zip(*columns, batch.column(5).to_pylist(), strict=True)):
                wide = np.frombuffer(ids, "<u2" if len(ids) == 2 * length else "<u4").astype("<u4")
                for sequence, offset, begin, end in plan.place(int(length), int(rank)):
                    which.append(i)
                    out.append((start + begin, end - begin, wide[begin:end].tobytes(), sequence, offset))
            if out:
                start, length, ids, sequence, offset = zip(*out, strict=True)
                kept = pa.array(which)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(kept), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                        pa.array(ids, pa.binary()), batch.column(1).take(kept), pa.array(sequence, pa.int64()),
                        pa.array(offset, pa.int64()),
                    ],
                    names=[id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = saved.join(before, ["length", "part"]).select(
        "_id", "doc_tokens", "start", "length", (F.col("rank") + F.col("before")).alias("rank"), "ids"
    )
    return ranked.mapInArrow(
        place,
        f"`{id_col}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
