"""Near-duplicate embeddings of one label, by exact cosine similarity.

Vectors are turned so that their first coordinates vary most (principal
components). Tiles of vectors are compared with each other: the products of the
leading coordinates are added up first, and what the rest can still add is at
most the product of the lengths of the remaining parts. A tile, row or pair
that can't reach the threshold any more is dropped without looking at its other
coordinates. Tiles whose first two coordinates are too far apart never meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.components import connected_components
from mercato.plans.storage import saved

THRESHOLD = 0.93
#: Vectors in a tile, on average.
TILE = 512
#: Coordinates after which pairs are checked against their bounds.
STEPS = (8, 24)
#: Products this close to the threshold are computed again from the vectors as given.
CLOSE = 1e-9


def _units(vectors: list[bytes]) -> np.ndarray:
    rows = np.stack([np.frombuffer(v, np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _axes(vectors: DataFrame) -> np.ndarray:
    """The principal axes (columns) of the unit vectors, from sums of products over all of them."""

    def add(batches):
        for batch in batches:
            if batch.num_rows:
                rows = _units(batch["vector"].to_pylist())
                yield pa.RecordBatch.from_pydict({"at": range(rows.shape[1] ** 2), "n": (rows.T @ rows).ravel()})

    summed = vectors.select("vector").mapInArrow(add, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).orderBy("at")
    products = summed.toArrow()["n"].to_numpy()
    size = int(round(len(products) ** 0.5))
    return np.linalg.eigh(products.reshape(size, size))[1][:, ::-1]


def similar_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The positions of all pairs of unit vectors in ``a`` and ``b`` with a cosine of at least ``threshold``."""
    x, y = a @ axes, b @ axes
    rows, columns = np.arange(len(a)), np.arange(len(b))
    total = np.zeros((len(a), len(b)))
    done = 0
    for step in (*STEPS, x.shape[1]):
        total += x[rows, done:step] @ y[columns, done:step].T
        done = step
        rest = np.outer(np.linalg.norm(x[rows, step:], axis=1), np.linalg.norm(y[columns, step:], axis=1))
        possible = total + rest >= threshold - CLOSE
        keep, use = possible.any(1), possible.any(0)
        total, possible = total[np.ix_(keep, use)], possible[np.ix_(keep, use)]
        rows, columns = rows[keep], columns[use]
        if not len(rows) or done >= x.shape[1]:
            break
    i, j = np.nonzero(possible)
    value = total[i, j]
    near = np.abs(value - threshold) < CLOSE
    value[near] = np.einsum("ij,ij->i", a[rows[i[near]]], b[columns[j[near]]])
    good = value >= threshold
    return rows[i[good]], columns[j[good]]


def _first_reached(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that the links between i and j lead to."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_vectors(
    rows: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = THRESHOLD
) -> DataFrame:
    """Each row's number of similar vectors and its group (``id`` column, ``n_links``, ``component_id``, ``kept``).

    Vectors link when their labels are equal and not NULL and their cosine in
    double precision is at least ``threshold``. ``component_id`` is the
    smallest id reached over links; ``kept`` marks the row of that id. A
    vector that is NULL, empty, zero or holds a NULL, NaN or infinite number
    links with nothing, nor do vectors of unequal length with each other. Equal vectors are compared once, however many there
    are, and rows with equal ids are vectors of their own.
    """
    if id != "vec_id" or vector != "embedding" or label != "label":
        rows = rows.select(F.col(id).alias("vec_id"), F.col(vector).alias("embedding"), F.col(label).alias("label"))
    kind = rows.schema["vec_id"].dataType.simpleString()
    values = F.col("embedding").cast("array<double>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.col("label").isNotNull() & (F.size("embedding") > 0) & ~bad & F.exists(values, lambda x: x != 0)

    def as_bytes(batches):
        for batch in batches:
            held = [np.array(v, np.float64).tobytes() for v in batch["values"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "label": batch["label"], "vector": held})

    # Zeros behind shorter vectors change no cosine; their length joins the label, so only equal lengths meet.
    label_kind, size = "string", F.size("embedding")
    good = rows.where(F.coalesce(sound, F.lit(False)))
    longest = good.agg(F.coalesce(F.max(size), F.lit(0))).first()[0]
    padded = F.concat(values, F.array_repeat(F.lit(0.0), F.lit(longest) - size))
    given = good.select(F.col("vec_id").alias("id"), F.concat_ws(":", size.cast("string"), F.col("label").cast("string")).alias("label"), padded.alias("values"))
    given = given.mapInArrow(as_bytes, f"id {kind}, label {label_kind}, vector binary")
    given = saved(given.withColumn("key", F.xxhash64("label", "vector")), "vectors")
    distinct = given.groupBy("key").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"))
    distinct = saved(distinct, "vectors-distinct")
    if distinct.isEmpty():
        return rows.select(F.col("vec_id").alias(id), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    axes = _axes(distinct)
    shared = rows.sparkSession.sparkContext.broadcast(axes)
    # Unit vectors this far apart in any coordinate have a smaller cosine.
    width = (2 - 2 * threshold) ** 0.5 + CLOSE

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                cells = np.floor(_units(batch["vector"].to_pylist()) @ shared.value[:, :2] / width).astype(np.int64)
                second = cells[:, -1] if cells.shape[1] > 1 else np.zeros(len(cells), np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells[:, 0]), pa.array(second)], names=[*batch.schema.names, "x", "y"])

    placed = distinct.mapInArrow(place, f"key long, label {label_kind}, vector binary, copies long, x long, y long")
    placed = saved(placed, "vectors-placed")
    sizes = placed.groupBy("label", "x", "y").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("parts"))
    tile = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tiles = saved(sizes.select("label", "x", "y", "parts", tile.alias("part")), "vectors-tiles")
    # Each pair of neighbouring cells once: the cell itself and four of the eight around it.
    steps = F.array(*[F.struct(F.lit(x).alias("dx"), F.lit(y).alias("dy")) for x, y in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))])
    around = tiles.withColumn("step", F.explode(steps)).select(
        "label", F.col("x").alias("ax"), F.col("y").alias("ay"), F.col("part").alias("a_part"),
        (F.col("x") + F.col("step.dx")).alias("x"), (F.col("y") + F.col("step.dy")).alias("y"),
    )
    met = around.join(tiles, ["label", "x", "y"]).where("x <> ax OR y <> ay OR a_part <= part")
    met = saved(met.withColumn("pair", F.xxhash64("label", "ax", "ay", "a_part", "x", "y", "part")), "vectors-pairs")
    left = met.select("pair", F.lit(0).alias("side"), "label", F.col("ax").alias("x"), F.col("ay").alias("y"), F.col("a_part").alias("part"))
    right = met.where("x <> ax OR y <> ay OR a_part <> part").select("pair", F.lit(1).alias("side"), "label", "x", "y", "part")
    dealt = placed.join(sizes, ["label", "x", "y"]).withColumn("part", F.pmod(F.hash("key"), F.col("parts")))
    dealt = dealt.join(left.union(right), ["label", "x", "y", "part"]).select("pair", "side", "key", "copies", "vector")

    def compare(table: pa.Table) -> pa.Table:
        side, keys, copies = (table[c].to_numpy() for c in ("side", "key", "copies"))
        units = _units(table["vector"].to_pylist())
        a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        alone = not len(b)
        i, j = similar_pairs(units[a], units[a if alone else b], shared.value, threshold)
        i, j = a[i], (a if alone else b)[j]
        if alone:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(keys)) + np.bincount(j, copies[i], len(keys))
        found = np.flatnonzero(links)
        return pa.table({"key": keys[found], "links": links[found].astype(np.int64), "root": keys[_first_reached(len(keys), i, j)[found]]})

    found = saved(dealt.groupBy("pair").applyInArrow(compare, "key long, links long, root long"), "vectors-links")
    joined = connected_components(found.select(F.col("key").alias("src"), F.col("root").alias("dst"))).toDF("key", "component")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    sets = distinct.select("key", "copies").join(links, "key", "left").join(joined, "key", "left")
    members = given.select("id", "key").join(sets, "key").withColumn("component", F.coalesce("component", "key"))
    members = saved(members.select("id", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vectors-members")
    least = members.groupBy("component").agg(F.min("id").alias("component_id"))
    linked = members.join(least, "component").select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select(F.col("vec_id").alias("id"), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(id), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def corpus_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The groups of near-duplicate ``embeddings``."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
