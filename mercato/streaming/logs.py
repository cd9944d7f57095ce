"""Append-only tables written once per micro-batch, for exactly-once stream sinks.

A streaming sink that writes micro-batch ``N`` to its own folder
``<table>/batch_id=N`` with ``overwrite`` is idempotent: when Structured
Streaming replays a batch after a failure, the replay replaces the same
folder with the same rows. Readers see the union of all batch folders, with
``batch_id`` as a column, and tell from them what holds now.

Rows inside a batch folder are partitioned by a hash bucket of the key, so a
job that needs only some keys reads only their buckets (partition pruning).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"
BUCKET = "key_bucket"
DEFAULT_BUCKETS = 64


def bucket_of(key: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Stable hash bucket of a key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_batch(df: DataFrame, table: str, batch_id: int, key: str | None = None, buckets: int = DEFAULT_BUCKETS) -> None:
    """Write one micro-batch of ``table``, replacing any earlier attempt of the same batch."""
    path = f"{table}/{BATCH}={batch_id}"
    if key is None:
        df.write.mode("overwrite").parquet(path)
    else:
        # One task writes a bucket, so a batch has one file for each.
        bucketed = df.withColumn(BUCKET, bucket_of(F.col(key), buckets)).repartition(BUCKET)
        bucketed.write.mode("overwrite").partitionBy(BUCKET).parquet(path)


def touched_buckets(keys: DataFrame, key: str, buckets: int = DEFAULT_BUCKETS) -> list[int]:
    """The buckets that hold ``keys``: at most ``buckets`` numbers, which keep a scan out of all other folders."""
    return [r[0] for r in keys.select(bucket_of(F.col(key), buckets)).distinct().collect()]


def read_log(spark: SparkSession, table: str, schema: T.StructType, bucketed: bool = False) -> DataFrame:
    """All batches of a log table with their ``batch_id`` (empty when nothing was written)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    if bucketed:
        full = full.add(T.StructField(BUCKET, T.IntegerType()))
    try:
        return spark.read.schema(full).parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], full)


SNAPSHOT = "upto"


def snapshot_path(table: str) -> str:
    """Folder of the compacted snapshots of a log table."""
    return f"{table}.snapshots"


def _snapshots(spark: SparkSession, table: str, schema: T.StructType, bucketed: bool = False) -> DataFrame:
    fields = list(schema.fields) + ([T.StructField(BUCKET, T.IntegerType())] if bucketed else [])
    full = T.StructType(fields + [T.StructField(SNAPSHOT, T.LongType())])
    try:
        return spark.read.schema(full).parquet(snapshot_path(table))
    except AnalysisException:
        return spark.createDataFrame([], full)


def read_compacted(
    spark: SparkSession, table: str, schema: T.StructType, bucketed: bool = False, before: int | None = None
) -> DataFrame:
    """The newest snapshot (rows tagged with its batch id) plus every later batch of a log.

    ``before`` limits both to batches below it, for a sink that must see only
    earlier batches. Without snapshots this is the whole log.
    """
    snaps = _snapshots(spark, table, schema, bucketed)
    if before is not None:
        snaps = snaps.where(F.col(SNAPSHOT) < before)
    newest = F.coalesce(snaps.select(F.max(SNAPSHOT)).scalar(), F.lit(-1))
    base = snaps.where(F.col(SNAPSHOT) == newest).withColumnRenamed(SNAPSHOT, BATCH)
    log = read_log(spark, table, schema, bucketed).where(F.col(BATCH) > newest)
    if before is not None:
        log = log.where(F.col(BATCH) < before)
    return log.unionByName(base.select(*log.columns))


def write_snapshot(rows: DataFrame, table: str, upto: int) -> None:
    """Store ``rows`` as what the log holds over batches up to ``upto``."""
    rows.write.mode("overwrite").parquet(f"{snapshot_path(table)}/{SNAPSHOT}={upto}")


def compact_sums(spark: SparkSession, table: str, schema: T.StructType, keys: list[str], upto: int) -> None:
    """Snapshot the per-key sums of an additive log over batches up to ``upto``."""
    rows = read_compacted(spark, table, schema, before=upto + 1)
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in keys]
    write_snapshot(rows.groupBy(*keys).agg(*sums), table, upto)
