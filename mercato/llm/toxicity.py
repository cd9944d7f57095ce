"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams.

A text's features are its distinct words, pairs of neighbouring words and
pairs with one word between them (skip-grams), hashed to a fixed number of
places. FTRL-proximal learns with a rate for each coordinate and an L1
penalty that leaves most weights at exactly zero, so the weights that remain
are few and are sent to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.texts import coded, extended, hashes, mixed, pack, pieces, slices, unpack, words

#: Places that features are hashed to; place 0 is the bias.
PLACES = 1 << 20
#: Learning rate, its smoothing, and the L1 (for each pass over the rows) and L2 penalties.
#: The L1 penalty keeps words that chance put into one or two toxic texts at or near no weight.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 2.0, 0.1
#: Toxic texts are the rarer class and count so many times.
TOXIC_WEIGHT = 3.0
EPOCHS = 15
#: Labelled texts that one task learns from; more texts make more tasks, whose weights are averaged.
SHARD_ROWS = 16_000
#: Labelled documents of a corpus that the classifier is fitted on, at most: a sample by a hash of the id.
SAMPLE_ROWS = 48_000
#: A text is rejected from this score on.
THRESHOLD = 0.7


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the place of every word, pair and skip-gram of the texts, repeats included.

    Case and characters around a word that are neither letters nor digits
    make no difference.
    """
    flat, lengths = words(texts)
    codes, distinct = coded(flat)
    bare = pc.replace_substring_regex(pc.utf8_lower(distinct), r"^[^\pL\pN]+|[^\pL\pN]+$", "")
    word = hashes(bare).astype(np.uint64)[codes]
    row = np.repeat(np.arange(len(texts)), lengths)
    rows, places = [row], [mixed(word)]
    for gap in (1, 2):
        within = row[gap:] == row[:-gap]
        pair = (word[:-gap] << np.uint64(32)) + word[gap:] + np.uint64(gap)
        rows.append(row[gap:][within])
        places.append(mixed(pair[within]))
    return np.concatenate(rows), (np.concatenate(places) % np.uint64(PLACES - 1) + np.uint64(1)).astype(np.int64)


def distinct_features(texts: pa.Array, used: np.ndarray) -> np.ndarray:
    """Each text's distinct features among the ``used`` places (a flag for each), as row * ``PLACES`` + place, ascending."""
    found = [np.zeros(0, np.int64)]
    for rows, part, _ in slices(texts, overlap=2):
        row, places = features(part)
        kept = np.flatnonzero(used[places])
        found.append(np.unique(rows[row[kept]] * PLACES + places[kept]))
    return np.unique(np.concatenate(found))


@dataclass(frozen=True)
class Weights:
    """The places with a weight, in ascending order, their weights, and the bias."""

    places: np.ndarray
    values: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        table = np.zeros(PLACES, np.float32)
        table[self.places] = self.values
        pairs = distinct_features(texts, table != 0)
        total = self.bias + np.bincount(pairs // PLACES, table[pairs % PLACES], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _ftrl(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The weights after ``EPOCHS`` passes over the rows' places, one row at a time."""
    z, n = np.zeros(PLACES), np.zeros(PLACES)

    def weights(at, passes):
        penalty = np.where(at == 0, 0, L1 * passes)
        pull = np.sign(z[at]) * penalty - z[at]
        return np.where(np.abs(z[at]) <= penalty, 0, pull / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for epoch in range(EPOCHS):
        for at, label in zip(rows, labels):
            w = weights(at, epoch + 1)
            error = (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label) * (TOXIC_WEIGHT if label else 1)
            step = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / ALPHA
            z[at] += error - step * w
            n[at] += error * error
    return weights(np.arange(PLACES), EPOCHS)


def train(labelled: DataFrame, text: str = "text", label: str = "toxic") -> Weights:
    """Learn from every row whose ``label`` is 0 or 1; other rows are left out.

    Rows are dealt at random to shards of about ``SHARD_ROWS`` rows, whatever
    their number, each shard learns on its own, and the weights are averaged.
    Without rows every text scores 0.5.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"))
    shards = -(-rows.count() // SHARD_ROWS) or 1
    rows = rows.withColumn("shard", F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(shards)).cast("int"))

    def extract(batches):
        every = np.ones(PLACES, bool)
        for batch in pieces(batches, "text", 4 << 20):
            pairs = distinct_features(batch["text"], every)
            parts = np.split(pairs % PLACES, np.searchsorted(pairs // PLACES, np.arange(1, batch.num_rows)))
            packed = [pack(np.append(0, p)) for p in parts]
            yield pa.RecordBatch.from_pydict({"shard": batch["shard"], "label": batch["label"], "places": packed})

    def learn(table: pa.Table) -> pa.Table:
        order = np.random.default_rng(7).permutation(table.num_rows)
        places = table["places"].to_pylist()
        found = _ftrl([unpack(places[i]) for i in order], table["label"].to_numpy()[order])
        at = np.flatnonzero(found)
        return pa.table({"place": at, "weight": found[at]})

    learned = (
        rows.mapInArrow(extract, "shard int, label double, places binary")
        .groupBy("shard")
        .applyInArrow(learn, "place long, weight double")
        .groupBy("place")
        .agg((F.sum("weight") / shards).alias("weight"))
        .orderBy("place")
        .toArrow()
    )
    places, values = learned["place"].to_numpy(), learned["weight"].to_numpy()
    bias = float(values[places == 0].sum())
    return Weights(places[places > 0], values[places > 0].astype(np.float32), bias)


def score(docs: DataFrame, weights: Weights, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with the probability in ``out`` (which replaces a column of that name) that the whole text is toxic.

    A NULL or empty text scores by the bias alone: the share of toxic texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kept = docs.drop(out)

    def run(batches):
        for batch in pieces(batches, text, 8 << 20):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.scores(batch[text]))], names=[*batch.schema.names, out])

    return kept.mapInArrow(run, extended(kept.schema, **{out: "double"}))


def _corpus_weights(spark: SparkSession, root: str, docs: DataFrame, held_out) -> Weights:
    """Learn from up to ``SAMPLE_ROWS`` labelled documents outside ``held_out``, a condition on ``doc_id``.

    The sampled labels are few enough to be sent to the texts, which stay where they are.
    """
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    sample = labels.where(~held_out & F.col("toxic").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    return train(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every text of ``documents``; a third of the ids is ``held_out`` from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score(docs.select("doc_id", "text"), _corpus_weights(spark, root, docs, held_out), out="score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The rows of ``docs`` that score below ``THRESHOLD`` by a model of all labelled documents below ``root``."""
    labelled = spark.read.parquet(f"{root}/documents.parquet")
    weights = _corpus_weights(spark, root, labelled, F.lit(False))
    return score(docs, weights, out="_toxicity").where(F.col("_toxicity") < THRESHOLD).drop("_toxicity")
