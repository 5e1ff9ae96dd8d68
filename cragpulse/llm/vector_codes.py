"""Short codes for vectors: each part of a vector becomes the number of the nearest codebook entry.

Every part position has a codebook, refined by k-means rounds. The parts are
kept in metric trees, built once by the anchors hierarchy from the middle out:
about the square root of n anchors share out the points, neighbouring anchors
are merged upwards into balls, and large anchors are split downwards the same
way. A ball caches the sum and count of its points. To assign all points, the
entries that may still be nearest are handed down from ball to ball; the list
shrinks until one entry owns the whole ball, which then counts by its cache
alone. Only points of balls that stay contested are compared one by one.

Components are integers throughout, so results don't depend on how rows are
spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cragpulse.session import scratch_path

#: Vectors whose parts share a tree; a stored row holds the trees of one block.
BLOCK = 1024

#: Anchors with more points than this are split again.
LEAF = 48

#: Components are multiplied by this and rounded down.
SCALE = 256

#: Scaled components must be smaller than this, so that distances fit 64-bit integers.
LARGEST = 1 << 24

#: Vectors with one label are dealt over so many keys wherever they must be joined.
SALTS = 256


@dataclass
class BallTree:
    """Balls over points in tree order; each ball holds a consecutive range of them.

    order: original place of each point; points: their components;
    balls: first, end, left child, right child (-1 for none), root last.
    """

    order: np.ndarray
    points: np.ndarray
    balls: np.ndarray

    def __post_init__(self) -> None:
        first, end = self.balls[:, 0], self.balls[:, 1]
        total = np.zeros((len(self.points) + 1, self.points.shape[1]), np.int64)
        np.cumsum(self.points, axis=0, out=total[1:])
        self.sums, self.counts = total[end] - total[first], end - first
        self.centres = self.sums / self.counts[:, None]
        sizes = self.counts
        at = np.repeat(first, sizes) + _within(sizes)
        away = ((self.points[at] - np.repeat(self.centres, sizes, axis=0)) ** 2).sum(axis=1)
        self.radii = np.sqrt(np.maximum.reduceat(away, np.cumsum(sizes) - sizes))

    @classmethod
    def build(cls, points: np.ndarray) -> BallTree:
        order, balls = _grow(points.astype(np.float64), np.arange(len(points)), 0)
        return cls(order, points[order], np.array(balls, np.int64))

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entry of each point in its original place, and each entry's sum and count of points.

        Of entries that are equally near, the first is taken.
        """
        n = len(entries)
        gaps = np.sqrt(((entries[:, None] - entries[None]) ** 2).sum(axis=2, dtype=np.float64))
        nearest = np.empty(len(self.points), np.int64)
        sums, counts = np.zeros((n, entries.shape[1]), np.int64), np.zeros(n, np.int64)
        balls, maybe = np.array([len(self.balls) - 1]), np.ones((1, n), bool)
        while len(balls):
            away = ((self.centres[balls, None] - entries[None]) ** 2).sum(axis=2)
            away[~maybe] = np.inf
            best = away.argmin(axis=1)
            lead = away - away[np.arange(len(balls)), best][:, None]
            # An entry is out if the best one is nearer for every point of the ball, with room for rounding.
            reach = 2 * self.radii[balls, None] * gaps[best]
            maybe &= lead <= reach + 1e-9 * (np.where(maybe, away, 0) + reach) + 1e-6
            left = maybe.sum(axis=1)
            for ball, entry in zip(balls[left == 1], maybe[left == 1].argmax(axis=1), strict=True):
                nearest[self.balls[ball, 0] : self.balls[ball, 1]] = entry
                sums[entry] += self.sums[ball]
                counts[entry] += self.counts[ball]
            inner = self.balls[balls, 2] >= 0
            leaves = (left > 1) & ~inner
            if leaves.any():
                at, found = self._compare(balls[leaves], maybe[leaves], entries)
                nearest[at] = found
                np.add.at(sums, found, self.points[at])
                counts += np.bincount(found, minlength=n)
            down = (left > 1) & inner
            balls, maybe = self.balls[balls[down], 2:4].ravel(), np.repeat(maybe[down], 2, axis=0)
        placed = np.empty_like(nearest)
        placed[self.order] = nearest
        return placed, sums, counts

    def _compare(self, balls: np.ndarray, maybe: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Points of the balls and the nearest among the entries that each ball's list still holds."""
        sizes, listed = self.counts[balls], maybe.sum(axis=1)
        at = np.repeat(self.balls[balls, 0], sizes) + _within(sizes)
        starts, width = np.repeat(np.cumsum(listed) - listed, sizes), np.repeat(listed, sizes)
        entry = np.nonzero(maybe)[1][np.repeat(starts, width) + _within(width)]
        away = ((self.points[np.repeat(at, width)] - entries[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(away * len(entries) + entry, np.cumsum(width) - width)
        return at, least % len(entries)


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _grow(points: np.ndarray, order: np.ndarray, first: int) -> tuple[np.ndarray, list[tuple[int, int, int, int]]]:
    """Tree order and balls of some points whose range starts at ``first``; children precede parents."""
    owner, anchors = _anchors(points[order])
    if len(anchors) < 2:
        return order, [(first, first + len(order), -1, -1)]
    groups = [order[owner == k] for k in range(len(anchors))]
    sequence, merges = _merged(points[order[anchors]], np.array([len(g) for g in groups]))
    balls: list[tuple[int, int, int, int]] = []
    placed, top = [], {}
    for k in sequence:
        group = groups[k]
        base = len(balls)
        if len(group) > LEAF:
            group, below = _grow(points, group, first)
            balls += [(a, b, *(c + base if c >= 0 else -1 for c in children)) for a, b, *children in below]
        else:
            balls.append((first, first + len(group), -1, -1))
        top[k] = len(balls) - 1
        placed.append(group)
        first += len(group)
    for node, (one, other) in enumerate(merges, len(groups)):
        balls.append((balls[top[one]][0], balls[top[other]][1], top[one], top[other]))
        top[node] = len(balls) - 1
    return np.concatenate(placed), balls


def _anchors(points: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Each point's anchor and the anchors' places: every new one is the point farthest from its own anchor."""
    anchors = [0]
    away = ((points - points[0]) ** 2).sum(axis=1)
    owner = np.zeros(len(points), np.int64)
    wanted = int(np.ceil(np.sqrt(len(points)))) if len(points) > LEAF else 1
    while len(anchors) < wanted:
        far = int(away.argmax())
        if away[far] == 0:
            break
        fresh = ((points - points[far]) ** 2).sum(axis=1)
        stolen = fresh < away
        owner[stolen], away[stolen] = len(anchors), fresh[stolen]
        anchors.append(far)
    return owner, anchors


def _merged(centres: np.ndarray, sizes: np.ndarray) -> tuple[list[int], list[tuple[int, int]]]:
    """Pairs of nodes to merge, closest first, and the order of the anchors that keeps each node together."""
    n = len(centres)
    spot, weight = centres.copy(), sizes.astype(np.float64)
    gaps = ((spot[:, None] - spot[None]) ** 2).sum(axis=2)
    np.fill_diagonal(gaps, np.inf)
    name, members, merges = list(range(n)), {k: [k] for k in range(n)}, []
    for node in range(n, 2 * n - 1):
        a, b = divmod(int(gaps.argmin()), n)
        merges.append((name[a], name[b]))
        members[node] = members.pop(name[a]) + members.pop(name[b])
        spot[a] = (spot[a] * weight[a] + spot[b] * weight[b]) / (weight[a] + weight[b])
        weight[a] += weight[b]
        name[a] = node
        gaps[b], gaps[:, b] = np.inf, np.inf
        gone = np.isinf(gaps[a])
        gaps[a] = np.where(gone, np.inf, ((spot - spot[a]) ** 2).sum(axis=1))
        gaps[:, a] = gaps[a]
    return members[name[a]], merges


def _plant(vectors: DataFrame, parts: int) -> DataFrame:
    """One row per block of vectors: ids, labels and the trees of all part positions."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                block = batch.slice(start, BLOCK)
                lengths = np.unique(block.column(2).value_lengths())
                flat = block.column(2).flatten().to_numpy(zero_copy_only=False)
                if len(lengths) > 1 or lengths[0] % parts or not lengths[0]:
                    raise ValueError(f"vectors must have one length, a multiple of {parts}; found {lengths.tolist()}")
                if len(flat) and np.abs(flat).max() >= LARGEST:
                    raise ValueError(f"vector components must be smaller than {LARGEST // SCALE}")
                cut = flat.astype(np.int64).reshape(len(block), parts, -1)
                trees = [BallTree.build(cut[:, k]) for k in range(parts)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block.column(0).to_pylist()], pa.list_(block.schema[0].type)),
                        pa.array([block.column(1).to_pylist()], pa.list_(block.schema[1].type)),
                        *(
                            pa.array([[getattr(t, name).astype(np.int32).tobytes() for t in trees]], pa.list_(pa.binary()))
                            for name in ("order", "points", "balls")
                        ),
                    ],
                    names=["ids", "labels", "orders", "points", "balls"],
                )

    id_type, label_type = (vectors.schema[c].dataType.simpleString() for c in ("_id", "_label"))
    return vectors.mapInArrow(
        plant,
        f"ids array<{id_type}>, labels array<{label_type}>, orders array<binary>, points array<binary>, balls array<binary>",
    )


def _trees(batch: pa.RecordBatch, row: int) -> list[BallTree]:
    orders, points, balls = (batch.column(name)[row].as_py() for name in ("orders", "points", "balls"))
    return [
        BallTree(
            np.frombuffer(o, np.int32),
            np.frombuffer(p, np.int32).astype(np.int64).reshape(len(o) // 4, -1),
            np.frombuffer(b, np.int32).astype(np.int64).reshape(-1, 4),
        )
        for o, p, b in zip(orders, points, balls, strict=True)
    ]


def _refined(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks (part, entry, component) moved to the rounded-down means of the parts they are nearest to."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for row in range(len(batch)):
                for k, tree in enumerate(_trees(batch, row)):
                    _, s, c = tree.assign(books[k])
                    sums[k] += s
                    counts[k] += c
        used = np.argwhere(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used[:, 0]), pa.array(used[:, 1]), pa.array(counts[counts > 0]), pa.array(list(sums[counts > 0]), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "sums"],
        )

    found = blocks.mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
    totals = found.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), *(F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(books.shape[2]))
    )
    moved = books.copy()
    for part, entry, n, *sums in totals.collect():  # one row per codebook entry
        moved[part, entry] = np.array(sums) // n
    return moved


def compress(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
) -> DataFrame:
    """Codes of all vectors and the error that replacing them by their codes makes.

    Returns the id column, code (two hex digits for each part), error (squared
    distance between the scaled vector and its entries), label_error (errors
    summed over equal labels, null labels together) and codebooks_sha256.

    A vector that is null or has a null or non-finite component is left out;
    the others must have one length, a multiple of ``parts``, and components
    below 65,536 in size. Codebooks start from the vectors with the smallest
    ids; with fewer vectors than ``entries`` there are as many entries. Rows
    that repeat an id or a vector get a code each, and an entry that no part is
    nearest to stays. Other columns are ignored; an empty table yields no row.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"entries must be 1..256, got {entries}")
    spark = vectors.sparkSession
    whole = F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = vectors.where(whole).select(
        F.col(id_col).alias("_id"),
        F.col(label_col).alias("_label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("_vector"),
    )
    path = scratch_path(spark, "vector_trees")
    _plant(scaled, parts).write.parquet(path)
    blocks = spark.read.parquet(path)

    chosen = scaled.orderBy(F.col("_id").asc_nulls_last(), "_vector").select("_vector").take(entries)
    books = np.array([r[0] for r in chosen], np.int64)
    books = books.reshape(len(chosen), parts, -1 if len(chosen) else 1).transpose(1, 0, 2)
    for _ in range(rounds if len(chosen) else 0):
        books = _refined(blocks, books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                trees = _trees(batch, row)
                codes = np.empty((len(trees[0].order), parts), np.uint8)
                error = np.zeros(len(codes), np.int64)
                for k, tree in enumerate(trees):
                    found = tree.assign(books[k])[0]
                    codes[:, k] = found
                    error[tree.order] += ((tree.points - books[k][found[tree.order]]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("ids")[row].values,
                        batch.column("labels")[row].values,
                        pa.array([c.tobytes().hex() for c in codes]),
                        pa.array(error),
                    ],
                    names=["_id", "_label", "code", "error"],
                )

    types = {name: scaled.schema[name].dataType.simpleString() for name in ("_id", "_label")}
    path = scratch_path(spark, "vector_codes")
    blocks.mapInArrow(encode, f"_id {types['_id']}, _label {types['_label']}, code string, error long").write.parquet(path)
    coded = spark.read.parquet(path).withColumn("_salt", F.pmod(F.xxhash64("_id", "code"), F.lit(SALTS)))
    # A label may have any number of vectors: one row for each label and salt meets the label's total.
    sums = coded.groupBy("_label", "_salt").agg(F.sum("error").alias("_part"))
    totals = sums.groupBy("_label").agg(F.sum("_part").alias("label_error")).withColumnRenamed("_label", "_of")
    salted = sums.join(totals, F.col("_label").eqNullSafe(F.col("_of"))).select("_of", F.col("_salt").alias("_key"), "label_error")
    same = F.col("_label").eqNullSafe(F.col("_of")) & (F.col("_salt") == F.col("_key"))
    return coded.join(salted, same).select(
        F.col("_id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
