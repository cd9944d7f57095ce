"""Clusters of vectors around centroids, by exact distances between whole numbers.

Every vector keeps, for each centroid, the distance at which it last stood and
the round in which that was measured. A later round loosens that distance by
how far the centroid has moved since then in a straight line, which is at most
the sum of its single moves; all earlier centroids are kept for this. Only
centroids that could still be as near as a vector's own are measured again,
exactly. The result is the same as measuring every distance in every round.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans.storage import Successive, saved

CLUSTERS = 16
ROUNDS = 3
#: Components of a vector.
WIDTH = 64
#: Components are counted in steps of one part of so many.
SCALE = 64
#: Share by which stored distances are widened, above the rounding error of their 32 bits.
SLACK = 1e-6
#: Whole numbers below this have exact products and sums of squares in double precision.
EXACT = 1 << 21
#: Largest component whose squared distances fit 64 bits.
LARGEST = 1 << 27


def squares(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """The exact squared distance of each point to one centroid."""
    apart = points - centroid
    return np.einsum("ij,ij->i", apart, apart)


def all_squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact squared distances of all points (rows) to all centroids (columns)."""
    if max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) >= EXACT:
        return np.stack([squares(points, c) for c in centroids], axis=1)
    a, b = points.astype(np.float64), centroids.astype(np.float64)
    return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)


def nearest(points: np.ndarray, history: list[np.ndarray], cluster: np.ndarray, distances: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid of the last round in ``history``, and its exact squared distance.

    Updates ``distances`` and the rounds in which they were ``seen`` in place.
    Ties go to the centroid with the smaller number.
    """
    now, centroids = len(history) - 1, history[-1]
    own = np.empty(len(points), np.int64)
    for c in range(len(centroids)):
        mine = cluster == c
        own[mine] = squares(points[mine], centroids[c])
    moved = np.stack([np.sqrt(((old - centroids).astype(np.float64) ** 2).sum(1)) for old in history])
    reach = np.sqrt(own) * (1 + SLACK)
    best, least = cluster.copy(), own.copy()
    for c, centroid in enumerate(centroids):
        bound = distances[:, c] * (1 - SLACK) - moved[seen[:, c], c] * (1 + SLACK)
        near = np.flatnonzero((bound <= reach) & (cluster != c))
        found = squares(points[near], centroid)
        distances[near, c], seen[near, c] = np.sqrt(found), now
        better = (found < least[near]) | ((found == least[near]) & (c < best[near]))
        best[near[better]], least[near[better]] = c, found[better]
    rows = np.arange(len(points))
    distances[rows, cluster], seen[rows, cluster] = np.sqrt(own), now
    return best, least


def _column(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _whole_points(rows: DataFrame, id: str, vector: str) -> DataFrame:
    """``id`` and ``point`` (whole numbers) of the sound vectors."""
    values = F.col(vector).cast("array<double>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.coalesce((F.size(values) == WIDTH) & ~bad, F.lit(False))
    step = lambda x: F.floor(x * SCALE)
    too_large = F.raise_error(F.lit(f"a component is beyond {LARGEST // SCALE}: its distances don't fit 64 bits"))
    whole = F.transform(values, lambda x: F.when(F.abs(x) < LARGEST // SCALE, step(x)).otherwise(too_large.cast("long")))
    return rows.where(sound).select(F.col(id).alias("id"), whole.alias("point"))


def _first_centroids(points: DataFrame, clusters: int) -> np.ndarray:
    order = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")).cast("binary"), 256)
    first = points.orderBy(order.asc_nulls_last(), "point").limit(clusters).select("point").toArrow()
    return np.array(first["point"].to_pylist(), np.int64).reshape(-1, WIDTH)


def _means(placed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The componentwise mean of each cluster, rounded down; an empty one keeps its centroid."""
    sums = [F.sum(F.col("point")[i]).alias(f"s{i}") for i in range(WIDTH)]
    new = centroids.copy()
    for row in placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        new[row.cluster] = [row[f"s{i}"] // row.n for i in range(WIDTH)]
    return new


def cluster_vectors(
    rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, id: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's cluster and squared distance (``id`` column, ``cluster``, ``distance``), and the centroids.

    Vectors with other than ``WIDTH`` components, or with a NULL, NaN or
    infinite one, have no row. Components count in whole steps of 1/``SCALE``,
    rounded down; one too large for exact distances in 64 bits fails the job.
    The first centroids are the vectors whose ids have the smallest digests (a
    NULL id comes last, vectors of one id go by their components), fewer where
    there are fewer vectors. After ``rounds`` rounds of moving the centroids to
    their vectors' means, the vectors are placed once more. Repeated rows and
    ids are vectors of their own. Other columns are ignored.

    Only the centroids reach the driver and every task: ``clusters`` vectors
    for each round.
    """
    id_type = rows.schema[id].dataType.simpleString()
    points = saved(_whole_points(rows, id, vector), "centroid-points")
    history = [_first_centroids(points, clusters)]
    count = len(history[0])
    if not count:
        return points.select(F.col("id").alias(id), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), history[0]
    kept = f"id {id_type}, point array<bigint>, cluster int, distance bigint, distances array<float>, seen array<int>"

    def start(batches):
        for batch in batches:
            if batch.num_rows:
                found = all_squares(_matrix(batch["point"], WIDTH), history[0])
                best = found.argmin(1)
                least = found[np.arange(len(found)), best]
                far = np.sqrt(found).astype(np.float32)
                columns = [batch["id"], batch["point"], best.astype(np.int32), least, _column(far), _column(np.zeros(far.shape, np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=names)

    def again(past: list[np.ndarray]):
        def place(batches):
            for batch in batches:
                if batch.num_rows:
                    far, seen = _matrix(batch["distances"], count).copy(), _matrix(batch["seen"], count).copy()
                    best, least = nearest(_matrix(batch["point"], WIDTH), past, batch["cluster"].to_numpy(), far, seen)
                    columns = [batch["id"], batch["point"], pa.array(best), pa.array(least), _column(far), _column(seen)]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

        return place

    names = ["id", "point", "cluster", "distance", "distances", "seen"]
    table = Successive(rows.sparkSession, "centroid-distances")
    placed = table.write(points.mapInArrow(start, kept))
    for _ in range(rounds):
        history.append(_means(placed, history[-1]))
        placed = table.write(placed.mapInArrow(again(list(history)), kept))
    return placed.select(F.col("id").alias(id), "cluster", "distance"), history[-1]


def corpus_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The clusters of ``embeddings``, with each cluster's and the whole inertia and digests of the centroids."""
    placed, centroids = cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    by_cluster = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, by_cluster.get(c, 0), sum(by_cluster.values()), digest) for c, digest in enumerate(digests)]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
