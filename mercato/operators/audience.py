"""Different customers of any period, from one small summary for each day.

A day's summary is a sketch of its customers and its number of orders. Sketches
of several days merge into one that counts a returning customer once, so orders
need not be read again for any period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: 2 ** 17 registers: the estimate is within 0.3 % of the truth in two cases of three, and within 2 % in practice always.
SKETCH_BITS = 17


def daily_customers(fact_orders: DataFrame) -> DataFrame:
    """One summary for each purchase date (``day``, ``orders``, ``customers``)."""
    bought = fact_orders.where(F.col("order_purchase_timestamp").isNotNull() & F.col("customer_unique_id").isNotNull())
    return bought.groupBy(F.col("order_purchase_timestamp").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_unique_id", SKETCH_BITS).alias("customers")
    )


def month_spans(daily: DataFrame) -> DataFrame:
    """Every period from the start of a month with orders to the end of the same or a later one."""
    months = daily.select(F.trunc("day", "month").alias("first_day")).distinct()
    # One row for each month; the window needs no more than those.
    later = F.collect_list("first_day").over(Window.orderBy("first_day").rowsBetween(0, Window.unboundedFollowing))
    return months.withColumn("later", later).withColumn("last", F.explode("later")).select("first_day", F.last_day("last").alias("last_day"))


def customers_in_periods(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Exact orders and estimated different customers of each distinct period (``first_day``, ``last_day``, both included).

    Months that a period covers whole are merged once for all periods, so a
    period merges its months and the days at its ends. A period without orders
    has zeros.
    """
    merged = lambda: (F.sum("orders").alias("orders"), F.hll_union_agg("customers").alias("customers"))
    months = daily.groupBy(F.trunc("day", "month").alias("day")).agg(*merged())
    parts = daily.withColumn("whole", F.lit(False)).unionByName(months.withColumn("whole", F.lit(True)))

    periods = periods.select("first_day", "last_day").distinct()
    step = F.expr("interval 1 month")
    spans = periods.where("first_day <= last_day").withColumn("month", F.explode(F.sequence(F.trunc("first_day", "month"), "last_day", step)))
    start, end = F.greatest("month", "first_day"), F.least(F.last_day("month"), "last_day")
    whole = (start == F.col("month")) & (end == F.last_day("month"))
    days = F.when(whole, F.array("month")).otherwise(F.sequence(start, end))
    wanted = spans.select("first_day", "last_day", whole.alias("whole"), F.explode(days).alias("day"))
    found = wanted.join(parts, ["whole", "day"]).groupBy("first_day", "last_day").agg(*merged())
    found = found.select("first_day", "last_day", "orders", F.hll_sketch_estimate("customers").alias("approx_customers"))
    return periods.join(found, ["first_day", "last_day"], "left").fillna(0)
