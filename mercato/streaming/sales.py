"""Monthly revenue maintained while orders and items arrive as streams.

Rows may arrive late: an item before its order, or a months-old order
version. The stream keeps a log of the versions of every order and item that
arrived, with the columns that choose between versions and those that sales
need. The version that counts is the smallest, as in the batch warehouse, so
it can be told from any number of versions. Each micro-batch

1. writes its own versions to the log;
2. reads the earlier versions of the orders it touches (only their storage
   buckets), and in one pass tells what each order adds to its month with and
   without the new versions;
3. appends the differences as per-month deltas.

No batch reads earlier raw rows. The monthly table is the sum of all deltas, so months reported earlier are
corrected when late rows arrive. Every write goes to the batch's own folder
and reads only earlier batches' versions, so a replayed batch rewrites the same
output: with the stream checkpoint, a restart neither loses nor
doubles rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions import date_key
from mercato.operators.staging import stage_order_items, stage_orders
from mercato.operators.warehouse import CALENDAR_END, CALENDAR_START, ITEM_CHOICE, ORDER_CHOICE
from mercato.sources.raw import RAW_COLUMNS, raw_schema
from mercato.streaming import logs

#: A version of an order (without item id) or of an item. From ``missing`` on, the columns are in the order that chooses the version.
VERSION = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.DecimalType(3, 0)),
        T.StructField("missing", T.IntegerType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
    ]
)
VERSION_KEYS = ["order_id", "order_item_id"]
#: Bits for each row of a batch in the table that tells which orders it touches (about one byte a row).
BITS_PER_ROW = 8
#: Batches of more rows do without that table, and read all orders in their buckets.
MOST_MARKED = 50_000_000
DELTA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("d_revenue", T.DecimalType(28, 2)),
        T.StructField("d_valued", T.LongType()),
        T.StructField("d_orders", T.LongType()),
    ]
)


def _key(d) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def versions(batch: DataFrame) -> DataFrame:
    """The order and item versions among the raw rows of ``batch`` (tagged with their ``kind``)."""
    orders = stage_orders(batch.where(F.col("kind") == "order").select(*RAW_COLUMNS["orders"]))
    items = stage_order_items(batch.where(F.col("kind") == "item").select(*RAW_COLUMNS["order_items"]))
    # Later columns of the choice decide only between versions that are equal in all that sales need.
    orders = orders.select("order_id", F.expr(ORDER_CHOICE[0]).alias("missing"), *ORDER_CHOICE[1:4])
    items = items.where(F.col("order_item_id").isNotNull()).select(*VERSION_KEYS, *ITEM_CHOICE[:3])
    rows = orders.unionByName(items, allowMissingColumns=True).where(F.col("order_id").isNotNull())
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in VERSION.fields])


def _chosen(rows: DataFrame, **when: Column) -> DataFrame:
    """The smallest version of every order and item among the rows that meet each condition, as a struct of that name."""
    version = F.struct(*[c for c in VERSION.names if c not in VERSION_KEYS])
    return rows.groupBy(*VERSION_KEYS).agg(*[F.min(F.when(c, version)).alias(name) for name, c in when.items()])


def monthly_deltas(earlier: DataFrame, arrived: DataFrame) -> DataFrame:
    """What the versions ``arrived`` change in each month, given the ``earlier`` versions of their orders.

    An order counts in monthly sales when it has an item and its current row
    a purchase date inside the warehouse calendar. Other orders among the
    earlier versions change nothing.
    """
    rows = earlier.withColumn("_old", F.lit(True)).unionByName(arrived.withColumn("_old", F.lit(False)))
    chosen = _chosen(rows, now=F.lit(True), before=F.col("_old"))
    is_item = F.col("order_item_id").isNotNull()
    totals = chosen.groupBy("order_id").agg(
        *[
            total.alias(f"{side}_{name}")
            for side in ("now", "before")
            for name, total in (
                ("date", F.max(date_key(F.col(f"{side}.order_purchase_timestamp")))),
                ("items", F.count(F.when(is_item & F.col(side).isNotNull(), 1))),
                ("value", F.sum(f"{side}.price").cast("decimal(18,2)")),
            )
        ]
    )
    sides = [
        F.struct(*[F.col(f"{side}_{c}").alias(c) for c in ("date", "items", "value")], F.lit(sign).alias("sign"))
        for side, sign in (("now", 1), ("before", -1))
    ]
    counted = totals.select(F.inline(F.array(*sides))).where((F.col("items") > 0) & F.col("date").between(_key(CALENDAR_START), _key(CALENDAR_END)))
    return counted.groupBy((F.col("date") / 10000).cast("int").alias("year"), ((F.col("date") / 100).cast("int") % 100).cast("int").alias("month")).agg(
        F.sum(F.coalesce("value", F.lit(0)) * F.col("sign")).cast("decimal(28,2)").alias("d_revenue"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("sign")).otherwise(0)).alias("d_valued"),
        F.sum("sign").alias("d_orders"),
    )


def touching(rows: DataFrame, arrived: DataFrame, size: int) -> DataFrame:
    """``rows`` without most of the orders that are not among the ``size`` rows ``arrived``, and without moving them.

    Each arrived order sets the bit at its hash in a table that every task gets.
    """
    place = F.pmod(F.xxhash64("order_id"), F.lit(BITS_PER_ROW * max(size, 64)))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = arrived.groupBy(word.alias("_word")).agg(F.bit_or(one).alias("_bits"))
    found = rows.withColumn("_word", word).join(F.broadcast(marks), "_word")
    return found.where(F.getbit("_bits", bit) == 1).drop("_word", "_bits")


class MonthlySalesSink:
    """``foreachBatch`` sink over a folder of logs below ``root``."""

    def __init__(self, root: str, buckets: int = logs.DEFAULT_BUCKETS, compact_every: int | None = None):
        self.buckets = buckets
        self.compact_every = compact_every
        self.order_state = f"{root}/order_state"
        self.delta_log = f"{root}/monthly_deltas"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        logs.write_batch(versions(batch), self.order_state, batch_id, "order_id", self.buckets)
        arrived = logs.read_log(spark, self.order_state, VERSION, bucketed=True).where(F.col(logs.BATCH) == batch_id)
        deltas = monthly_deltas(self.earlier(spark, arrived, batch_id), arrived.select(*VERSION.names))
        logs.write_batch(deltas, self.delta_log, batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(spark, batch_id)

    def earlier(self, spark: SparkSession, arrived: DataFrame, batch_id: int) -> DataFrame:
        """The versions before this batch of all orders that ``arrived``, and of a few others, which change nothing."""
        hit = [r[0] for r in arrived.select(logs.BUCKET).distinct().collect()]
        rows = logs.read_compacted(spark, self.order_state, VERSION, bucketed=True, before=batch_id).where(F.col(logs.BUCKET).isin(hit))
        size = arrived.count()
        return touching(rows, arrived, size).select(*VERSION.names) if size <= MOST_MARKED else rows.select(*VERSION.names)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Snapshot the version that counts of every order and item, and the monthly sums, over batches up to ``upto``."""
        rows = logs.read_compacted(spark, self.order_state, VERSION, bucketed=True, before=upto + 1)
        counts = _chosen(rows, now=F.lit(True)).select(*VERSION_KEYS, "now.*")
        logs.write_snapshot(counts.withColumn(logs.BUCKET, logs.bucket_of(F.col("order_id"), self.buckets)), self.order_state, upto)
        logs.compact_sums(spark, self.delta_log, DELTA, ["year", "month"], upto)


def tagged_stream(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """One stream of raw orders and items, each row tagged with its kind."""
    o = raw_orders.select(F.lit("order").alias("kind"), *RAW_COLUMNS["orders"])
    i = raw_items.select(F.lit("item").alias("kind"), *RAW_COLUMNS["order_items"])
    return o.unionByName(i, allowMissingColumns=True)


def start_monthly_sales(
    raw_orders: DataFrame,
    raw_items: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int | None = None,
):
    """Start the query that keeps the monthly deltas below ``root`` up to date.

    With ``compact_every`` the state and delta logs are snapshotted
    every that many batches, so each batch reads the newest snapshot plus the
    batches since.
    """
    writer = (
        tagged_stream(raw_orders, raw_items)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(MonthlySalesSink(root, compact_every=compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and orders: the sum of all deltas, months without orders dropped."""
    deltas = logs.read_compacted(spark, f"{root}/monthly_deltas", DELTA)
    totals = deltas.groupBy("year", "month").agg(
        F.sum("d_revenue").alias("_revenue"), F.sum("d_valued").alias("_valued"), F.sum("d_orders").alias("orders")
    )
    return totals.where(F.col("orders") > 0).select(
        "year",
        "month",
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
        F.when(F.col("_valued") > 0, F.col("_revenue")).cast("decimal(18,2)").alias("revenue"),
        F.col("orders").cast("long").alias("orders"),
    )


def run_monthly_sales(
    spark: SparkSession,
    orders_landing: str,
    items_landing: str,
    out: str,
    files_per_batch: int = 1,
    compact_every: int | None = 4,
) -> DataFrame:
    """Stream the raw order and item files to the end and return the monthly table."""
    orders = spark.readStream.schema(raw_schema("orders")).option("maxFilesPerTrigger", files_per_batch).parquet(orders_landing)
    items = spark.readStream.schema(raw_schema("order_items")).option("maxFilesPerTrigger", files_per_batch).parquet(items_landing)
    query = start_monthly_sales(
        orders, items, f"{out}/monthly_sales", f"{out}/checkpoints/monthly_sales", compact_every=compact_every
    )
    query.awaitTermination()
    return read_monthly_sales(spark, f"{out}/monthly_sales")
