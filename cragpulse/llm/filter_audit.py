"""How quality filters interact: what each one removes, alone and after others, in every order.

Texts are measured in one pass over their UTF-8 bytes by a table-driven
transducer: the next state (inside or outside a word) and what a byte counts
as are both looked up. Word spans go into a hash table that compares bytes, so
numbers of different words are exact. The measures decide which filters a
document fails. From then on only counts per combination of failed filters
travel, and every order of the filters is worked out from those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cragpulse.llm.text_bytes import GROUP_BYTES, SPACE, byte_groups, pieces, raw_bytes, runs, texts_of

MEASURES = ["n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols"]

#: Each filter's letter and when a document fails it, by its measures.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_symbols > 0",
}

#: The letter of the filter that a text fails if a document with a smaller id has the same text.
COPY = "E"

_NEXT = (~SPACE).astype(np.uint8)
#: What a byte counts as: a capital (1), the first byte of a code point (2), a symbol (4).
_COUNTS = np.full(256, 2, np.uint8)
_COUNTS[0x80:0xC0] = 0
_COUNTS[0x41:0x5B] |= 1
_COUNTS[list(b"#$%&*|")] |= 4


def _scan(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Capitals, code points and symbols of each text; owner and code of each word, and the words by code."""
    starts, ends = runs(_NEXT[data], bounds)
    marks = _COUNTS[data]
    sums = np.zeros((3, len(data) + 1), np.int32)
    for k in range(3):
        np.cumsum(marks >> k & 1, dtype=np.int32, out=sums[k, 1:])
    counts = np.diff(sums[:, bounds], axis=1)
    edges = np.column_stack([starts, ends]).ravel()
    if not len(edges):
        return counts, starts, starts, pa.array([], pa.large_string())
    # Every second piece is a word, the others are the gaps between them.
    coded = pieces(data, edges).dictionary_encode()
    return counts, np.searchsorted(bounds, starts, side="right") - 1, coded.indices.to_numpy()[::2], coded.dictionary


def measure_texts(texts: pa.Array, size: int = GROUP_BYTES) -> np.ndarray:
    """The measures of each text, one column each; a long text is scanned in parts that end at white space."""
    found = np.zeros((len(MEASURES), len(texts)), np.int64)
    for first, group in byte_groups(texts, size):
        data, bounds = raw_bytes(group)
        if len(data) > size:
            words: set[str] = set()
            start = 0
            while start < len(data):
                stop = min(start + size, len(data))
                while stop < len(data) and not SPACE[data[stop]]:
                    ahead = np.flatnonzero(SPACE[data[stop : stop + size]])
                    stop = stop + int(ahead[0]) if len(ahead) else min(stop + size, len(data))
                part = data[start:stop]
                counts, owners, codes, known = _scan(part, np.array([0, len(part)]))
                words.update(known.take(pa.array(np.unique(codes))).to_pylist())
                found[[0, 2, 3, 4], first] += [len(owners), *counts[:, 0]]
                start = stop
            found[1, first] = len(words)
            continue
        counts, owners, codes, known = _scan(data, bounds)
        last = first + len(group)
        found[0, first:last] = np.bincount(owners, minlength=len(group))
        different = np.unique(owners * (len(known) + 1) + codes) // (len(known) + 1)
        found[1, first:last] = np.bincount(different, minlength=len(group))
        found[2:, first:last] = counts
    return found


def _measured(docs: DataFrame) -> DataFrame:
    """_id, _part, _digest and the measures of ``_text``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure_texts(texts_of(batch.column(3)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *map(pa.array, found)], names=["_id", "_part", "_digest", *MEASURES]
            )

    kept = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("_id", "_part", "_digest"))
    return docs.mapInArrow(measure, f"{kept}, {', '.join(f'{m} long' for m in MEASURES)}")


def audit(
    docs: DataFrame,
    labels: DataFrame,
    filters: dict[str, str] = FILTERS,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "lang",
) -> DataFrame:
    """For each part of the corpus, order of the filters and step: what the step's filter does.

    ``filters`` maps letters to conditions on ``MEASURES``; ``COPY`` is added
    to them. Counts of documents: kept (after the step), removed (by it),
    redundant (failing its filter, but removed before), unique_fails (failing
    only its filter), good_lost and toxic_lost (removed by it, labelled as good
    or toxic) and shapley (removed by its filter, summed over all orders).

    A null text is empty and a null part is the empty string. A null id counts
    as greater than any other, and rows that repeat an id aren't copies of each
    other. Several labels of a document count together. Other columns are
    ignored; an empty table yields no row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("_id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("_part"),
        F.sha2(text, 256).alias("_digest"),
        text.alias("_text"),
    )
    failed = F.concat(*(F.when(F.expr(fails), letter).otherwise("") for letter, fails in filters.items()))
    judged = _measured(rows).select("_id", "_part", "_digest", failed.alias("_failed"))
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("_good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("_toxic"),
    )
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("_good", "_toxic")]
    labelled = judged.join(marks, "_id", "left").select("_id", "_part", "_digest", "_failed", *flags)

    # Only one row per text and kind of document meets the others of its text, however many copies there are.
    kind = ["_part", "_failed", "_good", "_toxic"]
    ids = labelled.groupBy("_id", "_digest", *kind).agg(F.count(F.lit(1)).alias("_n"))
    least = F.min(F.struct(F.col("_id").isNull().alias("unknown"), "_id", "_n"))
    groups = ids.groupBy("_digest", *kind).agg(F.sum("_n").alias("_n"), least.alias("_least"))
    rank = F.struct("_least.unknown", "_least._id")
    first = rank == F.min(rank).over(Window.partitionBy("_digest"))
    split = groups.withColumn("_firsts", F.when(first, F.col("_least._n")).otherwise(0)).select(
        "_part", "_good", "_toxic",
        F.inline(F.array(
            F.struct(F.col("_failed").alias("failed"), F.col("_firsts").alias("n")),
            F.struct(F.concat("_failed", F.lit(COPY)).alias("failed"), (F.col("_n") - F.col("_firsts")).alias("n")),
        )),
    )
    combinations = split.groupBy(F.col("_part").alias("part"), "failed").agg(
        F.sum("n").alias("n"), *(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("_good", "_toxic"))
    )

    letters = [*filters, COPY]
    orders = F.split(F.lit(",".join(map("".join, permutations(letters)))), ",")
    steps = combinations.withColumn("filter_order", F.explode(orders)).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")
    )
    letter = F.expr("substr(filter_order, step, 1)")
    reached = F.expr("translate(failed, left(filter_order, step - 1), '') = failed")
    fails = F.expr("contains(failed, substr(filter_order, step, 1))")

    def total(condition, count: str = "n"):
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    # Of all orders, a combination's share in which this filter comes first among the failed ones.
    share = F.expr(f"n * ({math.factorial(len(letters))} div greatest(length(failed), 1))")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(reached & ~fails).alias("kept"),
        total(reached & fails).alias("removed"),
        total(~reached & fails).alias("redundant"),
        total(F.col("failed") == letter).alias("unique_fails"),
        total(reached & fails, "_good").alias("good_lost"),
        total(reached & fails, "_toxic").alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).alias("shapley"),
    )
