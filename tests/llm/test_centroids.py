"""Clusters by loosened bounds against measuring every distance in plain Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from mercato.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, id int"


def plain(rows, rounds=3):
    """Clusters, distances and centroids without any bound."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:16]]

    def place():
        found = []
        for _, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres]
            found.append((distances.index(min(distances)), min(distances)))
        return found

    for _ in range(rounds):
        where = place()
        for c in range(len(centres)):
            mine = [v for (_, v), (at, _) in zip(kept, where) if at == c]
            if mine:
                centres[c] = [sum(column) // len(mine) for column in zip(*mine)]
    return sorted((i, *w) for (i, _), w in zip(kept, place())), centres


@pytest.mark.parametrize("spread, size", [(0.02, 1), (1.0, 1), (0.3, 40_000)])
def test_equal_to_plain_rounds(spark, spread, size):
    rng = np.random.default_rng(int(spread * 100))
    middles = rng.normal(size=(9, 64))
    vectors = [(size * (middles[i % 9] + spread * rng.normal(size=64))).astype(np.float32).tolist() for i in range(400)]
    # Repeated vectors and ids, ties between centroids, and vectors that don't count.
    odd = [None, [], [0.0] * 63, [None] + [0.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [0.0] * 64, [-0.0] * 64, *vectors[:60], *vectors[:5] * 8]
    rows = list(enumerate(vectors + odd)) + [(3, vectors[7])]
    table = spark.createDataFrame([(i, v, None, "clash", 0) for i, v in rows], SCHEMA).repartition(3)
    placed, centres = centroids.cluster_vectors(table)
    want, expected = plain(rows)
    assert centres.tolist() == expected
    assert sorted(map(tuple, placed.collect())) == want


def test_bounds_save_distances():
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.integers(0, 9, (500, 64)) + 100 * i for i in range(4)])
    first = points[[0, 500, 1000, 1500]]
    found = centroids.all_squares(points, first)
    far, seen = np.sqrt(found).astype(np.float32), np.zeros(found.shape, np.int32)
    best, _ = centroids.nearest(points, [first, first + 2], found.argmin(1), far, seen)
    assert (best == np.repeat(range(4), 500)).all() and (seen.sum(1) == 1).all()  # only its own centroid was measured again


def test_few_rows_missing_ids_and_too_large_numbers(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0
    table = spark.createDataFrame([(None, [1.0] * 64), (5, [2.0] * 64), (5, [2.0] * 64)], "vec_id long, embedding array<double>")
    placed, centres = centroids.cluster_vectors(table)
    assert len(centres) == 3 and sorted((str(r.vec_id), r.distance) for r in placed.collect()) == [("5", 0), ("5", 0), ("None", 0)]
    with pytest.raises(Exception, match="64 bits"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>"))
