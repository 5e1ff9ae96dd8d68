"""Selection of documents that resemble wanted text, by importance resampling.

Two bag models over hashed n-grams describe the texts: one of a target sample
(documents known to be good), one of the whole raw table. A document's
importance weight is the ratio of their likelihoods. Adding Gumbel noise to the
log weights and keeping the largest draws a sample without replacement in which
a document's chance follows its weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cragpulse.llm.text_bytes import SPACE, RunHasher, byte_groups, mixed, raw_bytes, runs, texts_of

#: Hash buckets of the n-gram models; bounds what is broadcast.
BUCKETS = 1 << 16

#: Most good documents that the target model is drawn from; bounds what is broadcast.
TARGET_ROWS = 20_000

#: Occurrences that both models are given in each bucket, so that rare n-grams say little.
SMOOTHING = 4.0

#: Log weights are per n-gram and scaled to a text of this many, so that length gives no advantage.
REFERENCE_LENGTH = 100

_KINDS = np.full(256, 2, np.uint8)
_KINDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), 0x5F, *range(0x80, 0x100)]] = 1
_KINDS[SPACE] = 0


def ngram_buckets(texts: pa.Array, hasher: RunHasher) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all single words and word pairs, and the text each belongs to.

    Words are runs of letters and digits or runs of other visible characters.
    """
    data, bounds = raw_bytes(texts)
    starts, ends = runs(_KINDS[data], bounds)
    words = hasher(data, starts, ends)
    owner = np.searchsorted(bounds, starts, side="right") - 1
    same = owner[1:] == owner[:-1]
    pairs = mixed(words[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[1:])[same]
    grams = np.concatenate([words, pairs]) >> np.uint64(48)
    return grams.astype(np.int64), np.concatenate([owner, owner[1:][same]])


def _draws(id_col: Column) -> Column:
    """Standard Gumbel noise, the same for an id in every run."""
    share = (F.shiftrightunsigned(F.xxhash64(id_col, F.lit("draw")), 11).cast("double") + 0.5) / F.lit(2.0**53)
    return -F.log(-F.log(share))


class ImportanceModel:
    """Log ratio of the target and the raw model for each bucket of n-grams."""

    def __init__(self, ratios: np.ndarray) -> None:
        self.ratios = ratios

    @classmethod
    def fit(cls, docs: DataFrame, target: DataFrame, id_col: str, text_col: str) -> ImportanceModel:
        """Count the n-grams of all ``docs`` and of those whose id is in ``target`` in one pass."""
        marked = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(
            F.broadcast(target.select(F.col(id_col).alias("_id"), F.lit(True).alias("_wanted"))), "_id", "left"
        )

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher, totals = RunHasher(), np.zeros((2, BUCKETS), np.int64)
            for batch in batches:
                wanted = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
                for first, texts in byte_groups(texts_of(batch.column(0))):
                    grams, owner = ngram_buckets(texts, hasher)
                    totals[0] += np.bincount(grams, minlength=BUCKETS)
                    totals[1] += np.bincount(grams[wanted[first + owner]], minlength=BUCKETS)
            used = np.flatnonzero(totals[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])], names=["bucket", "raw", "target"]
            )

        counted = marked.select("_text", "_wanted").mapInArrow(count, "bucket long, raw long, target long")
        raw, wanted = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for bucket, n, m in counted.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect():
            raw[bucket], wanted[bucket] = n, m
        expected = raw * (wanted.sum() / max(raw.sum(), 1.0))
        return cls(np.log((wanted + SMOOTHING) / (expected + SMOOTHING)))

    def log_weight(self, text: Column) -> Column:
        """The scaled log importance weight of a text; 0 for a text without words."""
        ratios = self.ratios

        @F.arrow_udf("double")
        def weigh(column: pa.Array) -> pa.Array:
            found, hasher = [np.zeros(0)], RunHasher()
            for _, texts in byte_groups(texts_of(column)):
                grams, owner = ngram_buckets(texts, hasher)
                sums = np.bincount(owner, ratios[grams], len(texts))
                found.append(REFERENCE_LENGTH * sums / np.maximum(np.bincount(owner, minlength=len(texts)), 1))
            return pa.array(np.concatenate(found))

        return weigh.asNondeterministic()(text)  # keeps Spark from running it again for each use


def resample(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_share: float = 0.998
) -> DataFrame:
    """``docs`` with log_weight, draw (log weight plus noise) and selected.

    ``labels`` names good documents: id column and quality, 1 for good. The k
    rows with the largest draws are selected; k is the number of rows that it
    takes to include ``keep_share`` of good documents, so a table with more
    good text gives a larger sample. Up to ``TARGET_ROWS`` good documents are
    taken by hash of the id and half of them make the target model; k is judged
    on all other good documents, which the model hasn't seen. The raw model
    counts every document.

    Null and empty texts have no n-gram and weigh like average text (0).
    Without any good document every row is selected with weight 0. Repeated
    rows get the same draw; null ids share one draw of noise.
    """
    good = labels.where("quality = 1").select(id_col).where(F.col(id_col).isNotNull()).distinct()
    ids = [row[0] for row in good.orderBy(F.xxhash64(id_col), id_col).limit(TARGET_ROWS).collect()]
    fitted = docs.sparkSession.createDataFrame([(i,) for i in ids[::2]], good.schema)
    judged = good.join(F.broadcast(fitted), id_col, "left_anti") if len(ids) > 1 else good
    model = ImportanceModel.fit(docs, fitted, id_col, text_col)

    def weighed(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("log_weight", model.log_weight(F.col(text_col)))
        return rows.withColumn("draw", F.col("log_weight") + _draws(F.col(id_col)))

    # Weighed before the join, so that no text is shuffled however many labels there are.
    known = weighed(docs.select(id_col, text_col)).select(id_col, "draw").join(judged, id_col)
    least = known.agg(F.percentile_approx("draw", 1 - keep_share, 100_000)).first()[0]
    least = float("-inf") if least is None else least
    return weighed(docs).withColumn("selected", F.col("draw") >= least)


def select_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The selected documents only, with their own columns, whatever these are called."""
    names = docs.columns
    inner = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.struct(*(f"`{c}`" for c in names)).alias("_row"))
    chosen = resample(inner, labels.withColumnRenamed(id_col, "_id"), "_id", "_text").where("selected")
    return chosen.select(*(F.col(f"_row.`{c}`").alias(c) for c in names))
