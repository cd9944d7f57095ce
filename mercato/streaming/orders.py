"""Keep a current-orders table up to date from a stream of raw order rows.

The current row of an order is a minimum over all its versions (see
``mercato.operators.warehouse.current_orders``), so it can be told from any
earlier minimum and the versions that came later. The table is kept that way:
each micro-batch writes its staged versions to its own folder, every few
batches all versions so far are merged into a snapshot with one row per order
id, and a reader merges the newest snapshot with the versions since. A late,
less complete version never wins, exact repeats change nothing, and a restart
resumes from the checkpoint: a replayed batch replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercato.operators.staging import stage_orders
from mercato.operators.warehouse import ORDER_COLUMNS, current_orders
from mercato.streaming import logs
from mercato.sources.raw import raw_schema


def order_versions(raw_orders: DataFrame) -> DataFrame:
    """The staged versions among raw order rows, without those that name no order."""
    return stage_orders(raw_orders).where(F.col("order_id").isNotNull()).select(*ORDER_COLUMNS)


def version_schema(spark: SparkSession) -> StructType:
    return order_versions(spark.createDataFrame([], raw_schema("orders"))).schema


def start_order_upserts(
    raw_stream: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int | None = None,
):
    """Start the query that merges arriving order versions into ``table``.

    With ``compact_every`` the table is merged into a snapshot every that many
    batches, so reading it costs the newest snapshot plus the batches since.
    """
    spark = raw_stream.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        logs.write_batch(batch, table, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            logs.write_snapshot(read_current_orders(spark, table, before=batch_id + 1), table, batch_id)

    writer = order_versions(raw_stream).writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_current_orders(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The maintained table: the current row of every order id (over the batches below ``before``)."""
    return current_orders(logs.read_compacted(spark, table, version_schema(spark), before=before))


def run_order_upserts(
    spark: SparkSession, landing: str, out: str, files_per_batch: int = 1, compact_every: int | None = 4
) -> DataFrame:
    """Stream the raw order files in ``landing`` to the end and return the current-orders table."""
    stream = spark.readStream.schema(raw_schema("orders")).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = start_order_upserts(
        stream, f"{out}/current_orders", f"{out}/checkpoints/current_orders", compact_every=compact_every
    )
    query.awaitTermination()
    return read_current_orders(spark, f"{out}/current_orders")
