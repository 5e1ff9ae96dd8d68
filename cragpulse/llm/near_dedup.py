"""Near duplicates by MinHash, with every link confirmed on whole shingle sets.

1. Each text becomes a set of word shingles, many minima of universal hashes
   of that set, and bands of those minima. Texts with equal sets are one class
   from here on, so copies are never compared.
2. Classes that share a band meet at the smallest id of that band's bucket.
   Two classes that share any bucket share such a centre.
3. The classes around a centre are dealt into blocks of bounded size. Each
   block is compared with the centre and within itself: first by minima, then
   exactly. Of the links found, only a spanning star leaves the task.
4. Classes linked to the centre need no further comparison with one another.
   Only those that aren't linked to it also meet the other blocks.
5. Alternating large-star and small-star steps join the stars to components.

With 48 bands of 5 minima, a pair at similarity 0.75 shares no band once in
some 440,000 cases. The comparison by minima rules out far fewer: together they
miss one such pair in some 420,000, and more similar pairs more rarely still.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cragpulse.llm.components import connected_components
from cragpulse.llm.shingles import WORDS, shingle_sets
from cragpulse.llm.text_bytes import RunHasher, byte_groups, mixed, texts_of
from cragpulse.session import scratch_path

BANDS, ROWS = 48, 5

#: Classes around a centre are compared in blocks of about so many, and of about so many bytes of text.
BLOCK, BLOCK_BYTES = 1024, 16 << 20

#: Copies of one text are dealt over so many keys wherever they must be joined.
SALTS = 256

#: Bits of the map by which most texts that nobody compares are left where they are.
#: It takes some 20 MB at most, however many texts there are.
NEEDED_BITS = 1 << 25

#: How far below the wanted similarity the share of equal minima may lie before a pair is ruled out;
#: five standard deviations of the estimate at 0.75, so that this loses less than the bands do.
MARGIN = 0.15

_DRAWN = np.random.default_rng(77003).integers(0, 2**32, (2, BANDS * ROWS), dtype=np.uint32)
_FACTORS, _SHIFTS = _DRAWN[0] | np.uint32(1), _DRAWN[1]


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The least value of each universal hash over each non-empty set, one row per set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    found = np.empty((len(_FACTORS), len(sets)), np.uint32)
    hashed = np.empty_like(values)
    for k in range(len(_FACTORS)):
        np.multiply(values, _FACTORS[k], out=hashed)
        hashed += _SHIFTS[k]
        np.minimum.reduceat(hashed, starts, out=found[k])
    return found.T


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each row of minima."""
    rows = least.reshape(len(least), BANDS, ROWS).astype(np.uint64)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(least), 1))
    for k in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return keys.view(np.int64)


def linked_groups(sets: list[np.ndarray], percent: int, known: np.ndarray) -> np.ndarray:
    """For each set the first set that it is connected to by links of at least ``percent`` similarity.

    ``known`` holds the first set that each is already known to be connected to, or itself.
    """
    label = known.copy()
    marks = minima(sets).astype(np.uint8)
    sizes = np.array([len(s) for s in sets])
    for i, own in enumerate(sets):
        others = i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
        # A set can't be that similar to one of a very different size.
        others = others[100 * np.minimum(sizes[others], len(own)) >= percent * np.maximum(sizes[others], len(own))]
        alike = (marks[others] == marks[i]).mean(axis=1) if len(others) else np.zeros(0)
        others = others[alike >= percent / 100 - MARGIN]
        if not len(others):
            continue
        flat = np.concatenate([sets[j] for j in others])
        at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
        shared = np.add.reduceat((own[at] == flat).astype(np.int64), np.cumsum([0, *sizes[others][:-1]]))
        linked = others[100 * shared >= percent * (len(own) + sizes[others] - shared)]
        if len(linked):
            joined = np.unique(label[[i, *linked]])
            label[np.isin(label, joined)] = joined[0]
    return label


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """_id, n_shingles, n_bytes of the text, digest of the set, band keys (none for an empty set)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        for batch in batches:
            for first, texts in byte_groups(texts_of(batch.column(1))):
                sets = shingle_sets(texts, hasher, words)
                filled = [i for i, s in enumerate(sets) if len(s)]
                keys: list[np.ndarray | None] = [None] * len(sets)
                if filled:
                    for i, row in zip(filled, band_keys(minima([sets[i] for i in filled])), strict=True):
                        keys[i] = row
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pc.binary_length(texts),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    names=["_id", "n_shingles", "n_bytes", "digest", "bands"],
                )

    id_type = docs.schema["_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"_id {id_type}, n_shingles long, n_bytes long, digest binary, bands array<long>")


def _blocks(row: Column) -> Column:
    """How many blocks the rows for which ``row`` is true need."""
    count, size = F.count(F.when(row, 1)), F.sum(F.when(row, F.col("n_bytes")))
    return F.greatest(F.ceil(count / BLOCK), F.ceil(size / BLOCK_BYTES)).cast("int")


def _own(blocks: str) -> Column:
    return F.pmod(F.xxhash64("_id"), F.col(blocks)).cast("int")


def _every(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def meet_centre(around: DataFrame) -> DataFrame:
    """Deal the classes around each centre (centre, _id, n_bytes) into blocks; the centre itself is in all of them."""
    blocks = around.groupBy("centre").agg(_blocks(F.lit(True)).alias("blocks"))
    places = F.when(F.col("_id") == F.col("centre"), _every("blocks")).otherwise(F.array(_own("blocks")))
    return around.join(blocks, "centre").select(
        "centre", F.explode(places).alias("block"), F.lit(0).alias("apart_block"), "_id", F.col("_id").alias("known"), "n_bytes"
    )


def meet_others(compared: DataFrame) -> DataFrame:
    """Let each class that isn't linked to its centre meet all others around it.

    ``compared`` has centre, _id, known (the smallest id that a class is linked
    to so far) and n_bytes. The classes apart from the centre are cut into
    blocks of their own, and each of these meets each block of all classes.
    """
    compared, apart = compared.distinct(), F.col("known") != F.col("centre")
    blocks = (
        compared.groupBy("centre")
        .agg(_blocks(F.lit(True)).alias("blocks"), _blocks(apart).alias("apart_blocks"))
        .where("blocks > 1 AND apart_blocks > 0")
    )
    as_any = F.transform(_every("apart_blocks"), lambda k: F.struct(_own("blocks").alias("block"), k.alias("apart_block")))
    as_apart = F.transform(_every("blocks"), lambda k: F.struct(k.alias("block"), _own("apart_blocks").alias("apart_block")))
    places = F.when(apart, F.array_union(as_any, as_apart)).otherwise(as_any)
    return compared.join(blocks, "centre").select("centre", F.inline(places), "_id", "known", "n_bytes")


def likely_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``_id`` occurs in ``wanted``, and some that only share a bit with one that does."""
    place = F.pmod(F.xxhash64("_id"), F.lit(NEEDED_BITS))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    marked = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bit"))
    marks = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or(marked).alias("_marks"))
    found = (word == F.col("_word")) & (F.getbit("_marks", bit) == 1)
    return rows.join(F.broadcast(marks), found).select(*rows.columns)


def group_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, words: int = WORDS
) -> DataFrame:
    """One row per document with the smallest id it is connected to by links between similar texts.

    Returns the id column, n_shingles, component_id and kept (the id is its
    component's smallest). Two texts are linked when their sets of word
    shingles share at least ``percent`` per cent of their union.

    A null or empty text has no shingles and links with nothing, and neither
    does a row whose id is null (its component_id is null, it is kept). Rows
    that repeat an id are judged by their own text each. Other columns are
    ignored; an empty table yields no row.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = docs.schema["_id"].dataType.simpleString()
    path = scratch_path(spark, "minhash")
    _signed(docs, words).write.parquet(path)
    signed = spark.read.parquet(path)

    classes = signed.where("_id IS NOT NULL AND n_shingles > 0").groupBy("digest").agg(F.min("_id").alias("first"))
    firsts = signed.join(classes.withColumnRenamed("first", "_id"), ["digest", "_id"])
    # Dealt out by band once, for the buckets and for their join alike.
    banded = firsts.select("_id", F.explode("bands").alias("band")).repartition("band")
    buckets = banded.groupBy("band").agg(F.min("_id").alias("centre"), F.max("_id").alias("last")).where("centre < last")
    sizes = signed.where("n_shingles > 0").groupBy("_id").agg(F.max("n_bytes").alias("n_bytes"))
    around = banded.join(buckets, "band").select("centre", "_id").distinct().join(sizes, "_id").select("centre", "_id", "n_bytes")

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("_id").combine_chunks()
        sets: list[np.ndarray] = []
        hasher = RunHasher()
        for _, texts in byte_groups(texts_of(group.column("_text").combine_chunks())):
            sets += shingle_sets(texts, hasher, words)
        filled = [i for i, s in enumerate(sets) if len(s)]
        group = group.drop_columns("_text").take(pa.array(filled, pa.int64())).combine_chunks()
        if filled:
            codes = group.column("known").combine_chunks().dictionary_encode().indices.to_numpy()
            known = np.unique(codes, return_index=True)[1][codes]
            label = linked_groups([sets[i] for i in filled], percent, known)
            group = group.set_column(group.column_names.index("known"), "known", group.column("_id").take(pa.array(label)))
        return group.select(["centre", "_id", "known", "n_bytes"])

    def compared(meetings: DataFrame, name: str) -> DataFrame:
        """The meetings' classes with the smallest id that each is linked to, written and read again."""
        # The meetings are written first, so that Spark knows how few texts are needed.
        meetings.write.parquet(f"{path}_{name}_meetings")
        met = spark.read.parquet(f"{path}_{name}_meetings")
        (
            likely_among(docs, met)
            .join(met, "_id")
            .groupBy("centre", "block", "apart_block")
            .applyInArrow(compare, f"centre {id_type}, _id {id_type}, known {id_type}, n_bytes long")
            .write.parquet(f"{path}_{name}")
        )
        return spark.read.parquet(f"{path}_{name}")

    near_centre = compared(meet_centre(around), "centre")
    links = near_centre.unionByName(compared(meet_others(near_centre), "others")).select("_id", "known")
    roots = connected_components(links)
    named = classes.join(roots, classes["first"] == roots["u"], "left").select(
        "digest", F.coalesce("v", "first").alias("component_id")
    )
    found = signed.select(
        "_id",
        "n_shingles",
        F.when(F.col("_id").isNotNull(), F.col("digest")).alias("digest"),
        F.pmod(F.xxhash64("_id"), F.lit(SALTS)).alias("salt"),
    )
    # A text may have any number of copies: only one row for each salt meets its class.
    salted = found.select("digest", "salt").distinct().join(named, "digest")
    return found.join(salted, ["digest", "salt"], "left").select(
        F.col("_id").alias(id_col),
        "n_shingles",
        F.coalesce("component_id", "_id").alias("component_id"),
        F.coalesce(F.col("_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that have a smaller id in their component.

    Columns stay as they are. Of rows that repeat both id and text one stays.
    """
    judged = group_near_copies(docs, id_col, text_col).groupBy(F.col(id_col).alias("_id"))
    special = judged.agg(F.bool_or(~F.col("kept")).alias("_dropped"), F.count(F.lit(1)).alias("_rows"))
    path = scratch_path(docs.sparkSession, "near_copies")
    special.where("_dropped OR _rows > 1").write.parquet(path)
    special = docs.sparkSession.read.parquet(path)
    # Most ids are neither dropped nor repeated, and their texts need not be shuffled.
    same = docs[id_col].eqNullSafe(special["_id"])
    repeated = docs.join(special.where("NOT _dropped"), same, "left_semi").dropDuplicates([id_col, text_col])
    return docs.join(special, same, "left_anti").unionByName(repeated)
