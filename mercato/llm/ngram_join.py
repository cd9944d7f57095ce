"""Near-duplicate documents: a Jaccard join on word n-grams.

The corpus is a sparse matrix of documents by n-grams, and the overlaps of all
documents are its product with itself. Only the parts of that product that can
hold a similar pair are computed:

* Documents with equal sets of n-grams are one row.
* Two sets as similar as asked share an n-gram among the first few of each, in
  an order that all documents agree on. N-grams found in many documents come
  last in that order, so shared boilerplate brings few documents together.
* Within a group that shares an n-gram, every document first meets two of the
  group only. Documents already connected need no further comparison, so a
  thousand near copies cost thousands of pairs, not a million.
* Rows whose sizes differ too much are never compared.

The pairs left are computed in blocks: the n-grams of many rows are matched
against one row's at once and counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.texts import groups, long_hashes, mixed, pieces, slices, words
from mercato.operators.components import connected_components
from mercato.plans.storage import saved

#: Words in an n-gram, and the similarity in percent from which documents link.
WORDS, PERCENT = 5, 75
#: An n-gram is common when at least one in so many documents holds it; common ones are at most so many times
#: the mean number of n-grams of a document.
COMMON = 2000
#: First n-grams looked at where at most a third are common. A similar pair shares each of them with a chance of
#: 5/8 or more, and so has fewer than SHARED in common with a chance below 10 ** -9 (10 ** -14 without common ones).
FIRST = 32
#: First n-grams that a pair must have in common, if it has that many.
SHARED = 4
#: Bytes of text held as n-grams at one time.
PIECE = 4 << 20


def ngram_sets(texts: pa.Array) -> list[np.ndarray]:
    """The hashes of each text's distinct n-grams, sorted; a shorter text's whole sequence is its only one."""
    found = [[] for _ in range(len(texts))]
    for rows, part, whole in slices(texts, WORDS - 1):
        for row, ngrams in zip(rows, _slice_sets(part, whole)):
            found[row].append(ngrams)
    return [sets[0] if len(sets) == 1 else np.unique(np.concatenate(sets)) for sets in found]


def _slice_sets(texts: pa.Array, whole: bool) -> list[np.ndarray]:
    flat, lengths = words(texts)
    word = long_hashes(flat)
    rolled = np.zeros(max(0, len(word) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + word[k : k + len(rolled)]
    rolled, found = mixed(rolled), []
    for start, n in zip(np.cumsum(lengths) - lengths, lengths):
        if n >= WORDS:
            found.append(np.unique(rolled[start : start + n - WORDS + 1]))
        elif n and whole:
            part = xxhash.xxh3_64_intdigest(word[start : start + n].tobytes(), seed=1)
            found.append(np.array([part], np.uint64))
        else:
            found.append(rolled[:0])
    return found


def _common_ngrams(docs: DataFrame, total: int) -> np.ndarray:
    """N-grams that many documents hold, by a count over all of them.

    Each task reports only what is frequent among its own documents, which
    whatever is frequent overall must be somewhere. Being on the list only
    moves an n-gram back in the order, so a count that is a little low does
    no harm.
    """

    def count(batches):
        for batch in pieces(batches, "text", PIECE):
            found, n = np.unique(np.concatenate(ngram_sets(batch["text"])), return_counts=True)
            often = n >= max(2, batch.num_rows // COMMON)
            yield pa.RecordBatch.from_pydict({"ngram": found[often].view(np.int64), "n": n[often]})

    counted = docs.select("text").mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    listed = counted.where(F.col("n") >= max(3, total // COMMON)).select("ngram").toArrow()
    return np.sort(listed["ngram"].to_numpy().astype(np.int64).view(np.uint64))


def _signatures(docs: DataFrame) -> DataFrame:
    """Each document's set (a hash of it), its size, and the n-grams under which it looks for similar ones."""
    common = docs.sparkSession.sparkContext.broadcast(_common_ngrams(docs, docs.count()))

    def sign(batches):
        for batch in pieces(batches, "text", PIECE):
            sets = ngram_sets(batch["text"])
            keys = []
            for found in sets:
                at = np.searchsorted(common.value, found)
                often = common.value[np.minimum(at, len(common.value) - 1)] == found if len(common.value) else np.zeros(len(found), bool)
                # Similar sets share SHARED of these for certain; where few n-grams are common, FIRST are enough.
                needed = len(found) - -(-PERCENT * len(found) // 100) + SHARED
                if often.sum() * 3 <= len(found):
                    needed = min(needed, FIRST)
                keys.append(np.concatenate([found[~often], found[often]])[:needed].view(np.int64) if len(found) else found.view(np.int64))
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch["id"],
                    "set": pa.array([_set_hash(s) if len(s) else None for s in sets], pa.int64()),
                    "size": pa.array([len(s) for s in sets], pa.int64()),
                    "keys": pa.array(keys, pa.list_(pa.int64())),
                }
            )

    kind = docs.schema["id"].dataType.simpleString()
    return saved(docs.mapInArrow(sign, f"id {kind}, set long, size long, keys array<long>"), "ngram-signatures")


def _set_hash(ngrams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(ngrams.tobytes()) - (1 << 63)


def _sets_of(short: list[bytes]) -> list[np.ndarray]:
    """The n-gram sets of compressed texts, some hundred texts at a time."""
    found = []
    for i in range(0, len(short), 500):
        texts = [zstandard.decompress(t) for t in short[i : i + 500]]
        found += ngram_sets(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
    return found


def _sizes_fit(a: str, b: str) -> Column:
    return (F.col(a) * 100 >= F.col(b) * PERCENT) & (F.col(b) * 100 >= F.col(a) * PERCENT)


def _links(pairs: DataFrame, sets: DataFrame, blocks: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of ``sets`` (``set``, ``short``: a compressed text that has it) that are similar.

    A row of the matrix meets up to some hundred others in one block; a row
    with more partners goes to several blocks.
    """
    block = F.pmod(F.xxhash64("a", F.pmod(F.xxhash64("b"), F.lit(64))), F.lit(blocks))
    placed = pairs.select("a", "b", block.alias("block"))
    right = placed.join(sets, F.col("b") == F.col("set")).select("block", "a", "b", "short")
    left = placed.select("block", "a").distinct().join(sets, F.col("a") == F.col("set"))
    rows = right.union(left.select("block", "a", F.lit(None).cast("long").alias("b"), "short"))

    def multiply(table: pa.Table) -> pa.Table:
        a, b = table["a"].to_numpy(), table["b"].fill_null(0).to_numpy()
        own, held = table["b"].is_null().to_numpy(), _sets_of(table["short"].to_pylist())
        links = [np.zeros((0, 2), np.int64)]
        for at in groups(a):
            row = held[at[own[at]][0]]
            others = [i for i in at if not own[i]]
            ngrams = np.concatenate([held[i] for i in others])
            sizes = np.array([len(held[i]) for i in others])
            hit = row[np.minimum(np.searchsorted(row, ngrams), len(row) - 1)] == ngrams
            overlap = np.add.reduceat(hit.astype(np.int64), np.cumsum(sizes) - sizes)
            good = 100 * overlap >= PERCENT * (len(row) + sizes - overlap)
            links.append(np.stack([a[others][good], b[others][good]], 1))
        found = np.concatenate(links)
        return pa.table({"src": found[:, 0], "dst": found[:, 1]})

    return saved(rows.groupBy("block").applyInArrow(multiply, "src long, dst long"), "ngram-links")


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's number of distinct n-grams and its group of near duplicates.

    Returns the ``id`` column, ``n_shingles`` and ``component_id``: the
    smallest id that is reached over links between documents whose n-gram sets
    have a Jaccard similarity of at least ``PERCENT``. Texts that are NULL or
    hold no word link with nothing. Rows with equal texts, also under equal
    ids, are in one group. Documents with a NULL id take part; the smallest
    other id names their group.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    blocks = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    signed = _signatures(docs)
    keys = signed.where("size > 0").select("set", "size", F.explode("keys").alias("key"))
    # Sets are hashes, so the least and the greatest are two of the group at random.
    heads = keys.groupBy("key").agg(F.min("set").alias("low"), F.max("set").alias("high"), F.count(F.lit(1)).alias("n"))
    # Only n-grams of more than one set matter from here on.
    keys = saved(keys.join(heads.where("low <> high").select("key", "low", "n"), "key").distinct(), "ngram-keys")
    # The set that shares most in a group is likely the original of its copies, and so links to most of them.
    weight = keys.groupBy("set").agg(F.sum("n").alias("weight"))
    hubs = keys.join(weight, "set").groupBy("key").agg(F.max(F.struct("weight", "set"))["set"].alias("hub"))
    starts = keys.join(hubs, "key").select(F.explode(F.array("low", "hub")).alias("a"), F.col("set").alias("b"), "size")
    starts = starts.where("a <> b").distinct()
    sizes = keys.select(F.col("set").alias("a"), F.col("size").alias("a_size")).distinct()
    starts = saved(starts.join(sizes, "a").where(_sizes_fit("size", "a_size")).select("a", "b"), "ngram-pairs")

    # One document stands for each set that still matters; rows that only share its id are sorted out by their sets.
    wanted = signed.join(keys.select("set").distinct(), "set", "left_semi").groupBy("set").agg(F.min(F.struct("id")).alias("one"))
    ids = wanted.select(F.col("one.id").alias("one")).distinct()

    def shorten(batches):
        for batch in batches:
            held = [zstandard.compress((t or "").encode("utf-8", "surrogatepass"), 1) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "short": held})

    def identify(batches):
        for batch in batches:
            sets = _sets_of(batch["short"].to_pylist())
            rows = [i for i, s in enumerate(sets) if len(s)]
            yield pa.RecordBatch.from_pydict({"set": pa.array([_set_hash(sets[i]) for i in rows], pa.int64()), "short": batch["short"].take(pa.array(rows, pa.int64()))})

    # Compressed texts are smaller than their n-grams, so they travel instead.
    short = docs.mapInArrow(shorten, f"id {docs.schema['id'].dataType.simpleString()}, short binary")
    sets = short.join(ids, short["id"].eqNullSafe(ids["one"]), "left_semi").mapInArrow(identify, "set long, short binary")
    sets = saved(sets.join(wanted, "set", "left_semi").dropDuplicates(["set"]), "ngram-sets")

    links = _links(starts, sets, blocks)
    joined = connected_components(links)
    rest = keys.select("key", "set", "size").distinct().join(joined.withColumnRenamed("id", "set"), "set", "left")
    rest = rest.withColumn("component", F.coalesce("component", "set"))
    mixed_keys = rest.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    rest = saved(rest.join(mixed_keys.select("key"), "key"), "ngram-rest")
    other = rest.toDF("key", "b", "b_size", "b_component")
    pairs = rest.join(other, "key").where((F.col("component") < F.col("b_component")) & _sizes_fit("size", "b_size"))
    # What a pair shares is counted up; too little for the smaller set's size rules it out.
    least = F.least(F.lit(SHARED), F.ceil(F.least("size", "b_size") * PERCENT / 100))
    counted = pairs.groupBy(F.col("set").alias("a"), "b").agg(F.count(F.lit(1)).alias("n"), F.min(least).alias("least"))
    more = _links(saved(counted.where("n >= least").select("a", "b"), "ngram-pairs"), sets, blocks)

    # The later links only merge whole components, so the earlier ones are not followed again.
    a, b = joined.toDF("src", "a"), joined.toDF("dst", "b")
    between = more.join(a, "src", "left").join(b, "dst", "left").select(F.coalesce("a", "src").alias("src"), F.coalesce("b", "dst").alias("dst"))
    merged = connected_components(between).toDF("component", "top")
    named = signed.join(joined.withColumnRenamed("id", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    named = named.join(merged, "component", "left").withColumn("component", F.coalesce("top", "component"))
    named = saved(named.select("id", "size", "component"), "ngram-named")
    least = named.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("least"))
    return named.join(least, "component", "left").select(
        F.col("id").alias(id), F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id")
    )


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The groups of near duplicates among ``documents``."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: one with the smallest id, a NULL id being the last."""
    # Ids may repeat or be NULL, so a row goes by its id and text.
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.xxhash64("text").alias("hash")))
    others = similar_documents(keyed, "_key").where("_key <> component_id").select("_key")
    # Rows without a word are in no group, so they all stay.
    alone = F.when(~F.coalesce(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False)), F.monotonically_increasing_id())
    kept = keyed.withColumn("_alone", alone).join(others, "_key", "left_anti")
    return kept.dropDuplicates(["_key", "_alone"]).select(*docs.columns)
