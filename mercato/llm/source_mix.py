"""Mix sources to target weights by repeating and dropping whole documents.

Every source gets a target size from its weight. Its documents are then wanted
equally often, say 1.3 times: once for certain, and once more with probability
0.3. Pivotal dependent rounding turns these probabilities into whole copies.
Two documents meet, and one hands its probability to the other at random until
one of them is settled at 0 or 1; the unsettled one goes on to meet the next.
Each document keeps its own chance, while the source's total hardly moves,
since documents of like size meet first. The unsettled remainders of all
groups combine in a tree of rounds over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.line_rules import BLANK
from mercato.operators.common import scalar
from mercato.plans.storage import saved

#: A source's text is repeated so many times at most.
MAX_REPEATS = 3
#: Documents of one source that meet in one group, on average.
GROUP = 200


def count_words(text: Column) -> Column:
    """The number of words of ``text``, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANK}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``sizes`` (``source``, ``source_size``, ``weight``).

    All sources together keep their total size and share it by weight, but no
    source gets more than ``max_repeats`` times its size; what it can't take
    is shared again by weight among the others, until none is above. Taking
    the sources in the order in which they fill up, the first whose even share
    fits tells the share of a unit of weight for all that are left.
    """
    full = F.lit(max_repeats) * F.col("source_size")
    order = Window.orderBy(full / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column: scalar(sizes, F.sum(column))
    ranked = sizes.select(
        (full / F.col("weight")).alias("fills_at"),
        F.coalesce(F.sum(full).over(before), F.lit(0)).alias("full_before"),
        F.coalesce(F.sum("weight").over(before), F.lit(0)).alias("weight_before"),
    )
    ranked = ranked.withColumn("share", (total("source_size") - F.col("full_before")) / (total("weight") - F.col("weight_before")))
    level = scalar(ranked.where("share <= fills_at"), F.min_by("share", "fills_at"))
    return sizes.withColumn("target", F.least(full.cast("double"), F.col("weight") * F.coalesce(level, F.lit(0.0))))


def _settle(rows: DataFrame, groups: list[Column], seed: int) -> DataFrame:
    """Let the rows (``key``, ``source``, ``size``, ``p``) of each group meet, largest first.

    Returns each group's documents that get a copy (``p`` = 1) and the one
    left unsettled (``p`` below 1).
    """
    luck = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    row = F.struct((-F.col("size")).alias("order"), "key", "size", "p", luck.alias("luck"))
    kind = "struct<order:bigint,key:string,size:bigint,p:double,luck:double>"
    start = F.struct(F.lit(None).cast(kind).alias("open"), F.array().cast(f"array<{kind}>").alias("taken"))

    def meet(state: Column, new: Column) -> Column:
        old = state["open"]
        both = old["p"] + new["p"]
        short = both < 1
        # Short of 1, one document gets all; beyond it, one is taken and the other keeps the rest.
        old_first = F.when(short, new["luck"] * both < old["p"]).otherwise(new["luck"] * (2 - both) < 1 - new["p"])
        winner, loser = F.when(old_first, old).otherwise(new), F.when(old_first, new).otherwise(old)
        settled = F.struct(
            F.when(short, winner.withField("p", both)).otherwise(loser.withField("p", both - 1)).alias("open"),
            F.when(short, state["taken"]).otherwise(F.array_append(state["taken"], winner.withField("p", F.lit(1.0)))).alias("taken"),
        )
        return F.when(old.isNull(), F.struct(new.alias("open"), state["taken"].alias("taken"))).otherwise(settled)

    met = rows.groupBy("source", *groups).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    ends = F.aggregate("rows", start, meet, lambda s: F.array_append(s["taken"], s["open"]))
    return met.select("source", F.explode(ends).alias("x")).select("x.key", "source", "x.size", "x.p")


def mix_sources(docs: DataFrame, sizes_name: str = "size", max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often to take each document (``key``, ``source``, ``size``, ``source_size``, ``target``, ``copies``).

    ``docs`` has ``key`` (string, unique), ``source`` and ``size``. Sources go
    by code point, NULL last, and weigh 1, 2, 3, 1, 2, 3 and so on. The choice
    depends only on keys, sources and sizes, so reruns agree. Documents of
    size 0 count for nothing but are treated alike.
    """
    docs = saved(docs.select("key", "source", F.col(sizes_name).alias("size")), "mix-sizes")
    named = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8")))
    sizes = saved(named.withColumn("weight", (turn - 1) % 3 + 1), "mix-sources")
    targets = saved(source_targets(sizes, max_repeats), "mix-targets")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = docs.join(targets.withColumn("wanted", wanted), docs["source"].eqNullSafe(targets["source"])).select(
        "key", docs["source"], "size", "source_size", "target", "wanted", F.floor("wanted").alias("whole")
    )
    # Rounding errors must not leave a chance that is only just not whole.
    chance = F.round(F.col("wanted") - F.col("whole"), 12)
    open_rows = rows.where((chance > 0) & (chance < 1)).select("key", "source", "size", chance.alias("p"))
    salts = -(-docs.count() // GROUP)
    band = F.floor(F.log2(F.col("size") + 1) * 4)
    taken, level = [], 0
    while True:
        groups = [band, F.pmod(F.xxhash64("key", F.lit(-1 - level)), F.lit(salts))] if salts > 1 else []
        met = saved(_settle(open_rows, groups, level), "mix-round")
        taken.append(met.where("p = 1").select("key"))
        open_rows = met.where("p < 1")
        if not groups:
            break
        salts, level = -(-salts // GROUP), level + 1
    luck = F.pmod(F.xxhash64("key", F.lit(level + 1)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    taken.append(open_rows.where(luck < F.col("p")).select("key"))
    extra = taken[0]
    for more in taken[1:]:
        extra = extra.union(more)
    copies = F.when(chance >= 1, 1).otherwise(0) + F.col("whole") + F.coalesce("extra", F.lit(0))
    return rows.join(extra.withColumn("extra", F.lit(1)), "key", "left").select(
        "key", "source", "size", "source_size", "target", copies.cast("long").alias("copies")
    )


def mix_documents(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``mix_sources`` for documents whose size is their number of words, with their ``id`` column.

    Rows with equal id and source are taken equally often, as one document.
    """
    key = F.to_json(F.struct(F.col(id).alias("i"), F.col(source).alias("s")))
    sized = docs.select(key.alias("key"), F.col(id).alias("id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"))
    sized = sized.groupBy("key", "source").agg(F.sum("size").alias("size"))
    kind = docs.schema[id].dataType.simpleString()
    return mix_sources(sized).withColumn(id, F.from_json("key", f"i {kind}")["i"])


def apply_mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as it is taken, with its own columns."""
    plan = mix_documents(docs).select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("copies").alias("_copies"))
    same = docs["doc_id"].eqNullSafe(plan["_id"]) & docs["source"].eqNullSafe(plan["_source"])
    taken = docs.join(plan.where("_copies > 0"), same)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns])


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that the mix takes of every document of ``documents``, beside its source's size and target."""
    return mix_documents(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
