"""Load review export files continuously as they land, each line exactly once.

Landed files arrive as Parquet files of export lines (``file_name``,
``line_no``, ``line``). The lines of one export file may arrive in several
parts and micro-batches, each part with lines of its own. A landed part that
holds any line number already seen for its file is the file arriving again
under the same name, and is ignored whole, however many lines it has. A
micro-batch parses the files of its new parts anew and whole with the batch
loader's rules, and appends accepted rows, rejected records and the names of
these files to per-batch folders; readers take each file from its newest batch. A
replayed batch rewrites its own folders and only consults earlier batches, so
a restart neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources import exports
from mercato.sources.ingest import REJECT_COLUMNS, review_exports
from mercato.sources.raw import RAW_COLUMNS, raw_schema
from mercato.streaming import logs

LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
FILES = T.StructType([T.StructField("file_name", T.StringType())])
REJECTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("field_count", T.IntegerType()),
        T.StructField("expected", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("record", T.StringType()),
    ]
)


#: Column that tells in which landed file a line came.
SOURCE = "landed_in"
REVIEWS = T.StructType([*FILES.fields, *raw_schema("order_reviews").fields])


class ReviewFileSink:
    """``foreachBatch`` sink writing lines, reviews, rejects and parsed file names below ``root``."""

    def __init__(self, root: str):
        self.lines = f"{root}/lines"
        self.reviews = f"{root}/order_reviews"
        self.rejects = f"{root}/rejects"
        self.files = f"{root}/loaded_files"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if SOURCE not in batch.columns:
            batch = batch.withColumn(SOURCE, F.lit(""))
        landed = batch.where(exports.file_filter(prefix="landing/reviews/")).dropDuplicates([SOURCE, "file_name", "line_no"]).persist()
        hit = logs.touched_buckets(landed, "file_name")
        known = logs.read_log(spark, self.lines, LINES, bucketed=True)
        known = known.where((F.col(logs.BATCH) < batch_id) & F.col(logs.BUCKET).isin(hit)).select(*LINES.names)
        new = new_parts(landed, known).select(*LINES.names).persist()
        try:
            logs.write_batch(new, self.lines, batch_id, "file_name")
            files = new.select("file_name").distinct()
            whole = known.join(files, "file_name", "left_semi").unionByName(new)
            split = review_exports(whole, keep=("file_name",))
            logs.write_batch(split.accepted, self.reviews, batch_id)
            logs.write_batch(split.rejected.select(*REJECT_COLUMNS), self.rejects, batch_id)
            logs.write_batch(files, self.files, batch_id)
        finally:
            new.unpersist()
            landed.unpersist()


def new_parts(landed: DataFrame, known: DataFrame) -> DataFrame:
    """The lines of ``landed`` parts that repeat no ``known`` line, nor one of an earlier-named part of the same batch."""
    places = landed.groupBy("file_name", "line_no").agg(F.min(SOURCE).alias("first"))
    lines = landed.select(SOURCE, "file_name", "line_no").join(places, ["file_name", "line_no"])
    seen = known.select("file_name", "line_no").distinct().withColumn("seen", F.lit(True))
    repeats = lines.join(seen, ["file_name", "line_no"], "left").where(F.col("seen") | (F.col("first") < F.col(SOURCE)))
    return landed.join(repeats.select(SOURCE, "file_name").distinct(), [SOURCE, "file_name"], "left_anti")


def start_review_loader(lines_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    writer = lines_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ReviewFileSink(root))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _newest(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """The rows of each file from the last batch that parsed it."""
    files = logs.read_log(spark, f"{root}/loaded_files", FILES).groupBy("file_name").agg(F.max(logs.BATCH).alias(logs.BATCH))
    return logs.read_log(spark, f"{root}/{table}", schema).join(files, ["file_name", logs.BATCH], "left_semi")


def read_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The raw review table the stream appended to."""
    return _newest(spark, root, "order_reviews", REVIEWS).select(*RAW_COLUMNS["order_reviews"])


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _newest(spark, root, "rejects", REJECTS).select(*REJECT_COLUMNS)


#: Landed bytes that a micro-batch takes. Its fixed cost is that of a dozen small jobs, so many small files share one.
BATCH_BYTES = 256 << 20


def run_review_loader(spark: SparkSession, landing: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the landed review files to the end and return the raw review table.

    A micro-batch takes files up to ``BATCH_BYTES``, or ``files_per_batch`` of them where that is given.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    stream = spark.readStream.schema(LINES).option(*limit).parquet(landing)
    stream = stream.select("*", F.col("_metadata.file_path").alias(SOURCE))
    query = start_review_loader(stream, out, f"{out}/checkpoints/reviews")
    query.awaitTermination()
    return read_reviews(spark, out)
