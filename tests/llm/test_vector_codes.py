"""Vector codes against plain k-means on integers."""

import hashlib

import numpy as np
import pytest

from cragpulse.llm import queries, vector_codes
from frames import data_dir


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """rows: (id, vector, label); all distances by brute force."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = np.floor(256 * np.array([r[1] for r in rows], np.float64)).astype(np.int64).reshape(len(rows), parts, -1)
    books = points[:entries].copy()

    def nearest():
        away = ((points[:, None] - books[None]) ** 2).sum(axis=3)
        return away.argmin(axis=1), away.min(axis=1).sum(axis=1)

    for _ in range(rounds):
        codes, _ = nearest()
        for k in range(parts):
            for e in range(len(books)):
                own = points[codes[:, k] == e, k]
                if len(own):
                    books[e, k] = own.sum(axis=0) // len(own)
    codes, errors = nearest()
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel())).encode()).hexdigest()
    labels = {}
    for r, e in zip(rows, errors):
        labels[r[2]] = labels.get(r[2], 0) + int(e)
    return {r[0]: ("".join(f"{c:02x}" for c in code), int(e), labels[r[2]], digest) for r, code, e in zip(rows, codes, errors)}


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_codes_equal_brute_force(spark, scale):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    got = {r[0]: tuple(r)[1:] for r in queries.vector_code_errors(spark, data_dir(scale)).collect()}
    assert got == plain_codes(rows)


def test_codes_of_copies_ties_and_bad_vectors(spark):
    nan, inf = float("nan"), float("inf")
    draw = np.random.default_rng(8)
    rows = [(i, [float(x) for x in draw.integers(-3, 3, 4) / 256], None if i % 3 else "a") for i in range(300)]
    rows += [(i, [0.5, -0.5, 0.25, 0.0], "hot") for i in range(300, 3000)]
    bad = [(5000, None, "a"), (5001, [nan] * 4, "a"), (5002, [1.0, None, 1.0, 1.0], "a"), (5003, [inf, 1.0, 1.0, -inf], None)]
    schema = "vec_id long, embedding array<float>, label string, code int, _id int"
    frame = spark.createDataFrame([(*r, 1, 1) for r in rows + bad], schema).repartition(3)
    got = {r[0]: tuple(r)[1:] for r in vector_codes.compress(frame, parts=2, entries=5).collect()}
    assert got == plain_codes(rows, 2, 5)
    few = {r[0]: tuple(r)[1:] for r in vector_codes.compress(frame.where("vec_id < 3"), parts=2).collect()}
    assert few == plain_codes(rows[:3], 2)
    assert vector_codes.compress(frame.where("vec_id >= 5000"), parts=2).count() == 0


def test_trees_own_every_point_once():
    draw = np.random.default_rng(2)
    points = np.concatenate([draw.normal(c, 5, (700, 3)) for c in (0, 100, 3000)] + [np.full((900, 3), 7)]).astype(np.int64)
    tree = vector_codes.BallTree.build(points)
    assert sorted(tree.order) == list(range(len(points))) and (tree.points == points[tree.order]).all()
    assert tuple(tree.balls[-1, :2]) == (0, len(points))
    for first, end, left, right in tree.balls:
        if left >= 0:
            assert (first, end) == (tree.balls[left, 0], tree.balls[right, 1]) and tree.balls[left, 1] == tree.balls[right, 0]
    entries = points[::97]
    found, sums, counts = tree.assign(entries)
    assert (found == ((points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert counts.sum() == len(points) and (sums.sum(axis=0) == points.sum(axis=0)).all()
