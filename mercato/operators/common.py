"""Small building blocks shared by the reports: ratios, scalars and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.plans.storage import saved


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL on a zero or NULL divisor."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * numerator / denominator`` as a double; NULL on a zero divisor."""
    return F.try_divide(F.lit(100.0) * _c(numerator).cast("double"), _c(denominator).cast("double"))


def money_sum(col: Column | str) -> Column:
    """Exact decimal sum kept at ``decimal(18,2)``; NULL when all inputs are NULL."""
    return F.sum(_c(col)).cast("decimal(18,2)")


def money_sum_or_zero(col: Column | str) -> Column:
    """Exact decimal sum at ``decimal(18,2)``, 0.00 when nothing is summed."""
    return F.coalesce(F.sum(_c(col)), F.lit(0)).cast("decimal(18,2)")


def scalar(df: DataFrame, expr: Column) -> Column:
    """A one-value aggregate over ``df`` as a column (a scalar subquery).

    Spark evaluates the subquery once and substitutes the value, so nothing
    is cross joined and no row reaches the Python driver.
    """
    return df.select(expr).scalar()


def top_k(df: DataFrame, order: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps its best ``n`` rows, so only ``n`` rows per task move.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def running_total(
    df: DataFrame,
    order: list[Column],
    weight: Column | str,
    out: str,
    position: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add a running total of ``weight`` (and optionally the row position) in a global order.

    A window without a partition would pull every row into one task. Instead
    the rows are range-partitioned on ``order`` into ``buckets`` balanced
    ranges (Spark samples the boundaries), which are written with their
    number: a second reading must see the same ranges. Each range is totalled, the small
    table of per-range offsets is broadcast (its size is ``buckets``), and a
    window inside each range adds the local running total. The result equals
    the single-window answer; ties in ``order`` stay in one range.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = _c(weight)
    ranged = saved(df.repartitionByRange(n, *order).withColumn("_bucket", F.spark_partition_id()), "ranges")
    ranged = ranged.withColumn("_w", w).withColumn("_one", F.lit(1))
    totals = ranged.groupBy("_bucket").agg(F.sum("_w").alias("_t"), F.sum("_one").alias("_c"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_t_off"),
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_c_off"),
    )
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_t_run", F.sum("_w").over(inside)).withColumn(
        "_c_run", F.sum("_one").over(inside)
    )
    joined = local.join(F.broadcast(offsets), "_bucket")
    result = joined.withColumn(out, F.col("_t_run") + F.col("_t_off"))
    if position:
        result = result.withColumn(position, (F.col("_c_run") + F.col("_c_off")).cast("long"))
    return result.drop("_bucket", "_w", "_one", "_t_run", "_c_run", "_t_off", "_c_off")


def group_medians(counted: DataFrame, keys: list[str], value: str, n: str, width: int = 4096) -> DataFrame:
    """The exact median of each group (``keys``, ``median`` double) from counted whole values.

    ``counted`` has one row for each distinct ``value`` of a group and says how
    often (``n``) it occurs; NULL values are left out. The median of an even
    number of values is the mean of the middle two. Ranks are found in two
    steps, first among ranges of ``width`` values and then inside the one or
    two that hold the middle, so no task holds all values of a large group.
    ``counted`` is read three times: give it a stored table.
    """
    known = counted.where(F.col(value).isNotNull()).withColumn("_range", F.floor(F.col(value) / width))
    sizes = known.groupBy(*keys).agg(F.sum(n).alias("_size"))
    before = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    skipped = lambda count, *by: F.coalesce(F.sum(count).over(before(*by)), F.lit(0))
    ranges = known.groupBy(*keys, "_range").agg(F.sum(n).alias("_in"))
    ranges = ranges.withColumn("_before", skipped("_in", *keys, "_range")).join(sizes, keys)
    low, high = F.floor((F.col("_size") + 1) / 2), F.floor(F.col("_size") / 2) + 1
    holds = lambda rank, count: (F.col("_before") < rank) & (rank <= F.col("_before") + F.col(count))
    middle = ranges.where(holds(low, "_in") | holds(high, "_in")).drop("_in")
    values = known.join(middle, [*keys, "_range"]).withColumn("_before", F.col("_before") + skipped(n, *keys, "_range", value))
    share = lambda rank: F.sum(F.when(holds(rank, n), F.col(value)))
    return values.groupBy(*keys).agg(((share(low) + share(high)) / 2).alias("median"))
