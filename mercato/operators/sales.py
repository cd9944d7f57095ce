"""Sales reports over the order and item facts.

Revenue is always item price without freight; no order status is filtered
out. Months are purchase months of the wall-clock purchase time, so results
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.common import money_sum, money_sum_or_zero, pct, ratio

PERIODS = ("day", "month", "year")


def monthly_sales(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue and orders per purchase month inside the warehouse calendar.

    Orders join the calendar on ``date_key``, so orders without a purchase
    time or outside the calendar are left out. The calendar is a fixed-size
    table (one row per day), broadcast to every task.
    """
    calendar = F.broadcast(dim_date.select("date_key", "year", "month", "month_name"))
    return (
        fact_orders.select("date_key", "total_order_value")
        .join(calendar, "date_key")
        .groupBy("year", "month", "month_name")
        .agg(money_sum("total_order_value").alias("revenue"), F.count(F.lit(1)).alias("orders"))
        .select(
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            "month_name",
            "revenue",
            "orders",
        )
    )


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Month-over-month percent change in revenue.

    ``previous_revenue`` is the revenue of the immediately preceding calendar
    month when that month has sales, else NULL; a month after a gap has NULL
    growth. The window runs over one row per month, a small fixed set.
    """
    index = F.col("year") * 12 + F.col("month")
    w = Window.orderBy("_m")
    m = sales.select("year", "month", "revenue").withColumn("_m", index)
    prev = F.lag("revenue").over(w)
    prev_index = F.lag("_m").over(w)
    out = m.withColumn(
        "previous_revenue", F.when(prev_index == F.col("_m") - 1, prev).cast("decimal(18,2)")
    )
    return out.select(
        "year",
        "month",
        "revenue",
        "previous_revenue",
        pct(F.col("revenue") - F.col("previous_revenue"), F.col("previous_revenue")).alias("growth_pct"),
    )


def order_volume_by_period(fact_orders: DataFrame, period: str = "month") -> DataFrame:
    """Orders per purchase day, month or year (``period_start`` is the first day)."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, got {period!r}")
    day = F.col("order_purchase_timestamp").cast("date")
    start = day if period == "day" else F.trunc(day, period)
    return (
        fact_orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(start.alias("period_start"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def average_ticket(fact_orders: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean order value (freight excluded) over orders with a value, overall or per ``by`` columns."""
    agg = fact_orders.groupBy(*by).agg(
        F.count("total_order_value").alias("orders"),
        money_sum("total_order_value").alias("revenue"),
    )
    return agg.select(*by, "orders", "revenue", ratio("revenue", "orders").alias("average_ticket"))


def purchase_timing(fact_orders: DataFrame) -> DataFrame:
    """Orders and revenue by weekday (1 Monday to 7 Sunday) and hour of purchase."""
    ts = F.col("order_purchase_timestamp")
    return (
        fact_orders.where(ts.isNotNull())
        .groupBy((F.weekday(ts) + 1).cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("total_order_value").alias("revenue"))
    )


def order_status_funnel(current_orders: DataFrame) -> DataFrame:
    """Orders per purchase month and status, items or not, with each status's share of the month.

    The share window is partitioned by month and holds one row per status.
    """
    ts = F.col("order_purchase_timestamp")
    counts = (
        current_orders.where(ts.isNotNull())
        .groupBy(F.trunc(ts.cast("date"), "month").alias("month_start"), "order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    month_total = F.sum("orders").over(Window.partitionBy("month_start"))
    return counts.select("month_start", "order_status", "orders", pct("orders", month_total).alias("share_pct"))


def item_categories(fact_items: DataFrame, products: DataFrame) -> DataFrame:
    """Item facts with the product dimension's category, ``unknown`` when the product is absent."""
    cats = products.select("product_id", "product_category_name")
    return fact_items.join(cats, "product_id", "left").withColumn(
        "product_category_name", F.coalesce("product_category_name", F.lit("unknown"))
    )


def category_monthly_revenue(fact_items: DataFrame, products: DataFrame) -> DataFrame:
    """Item revenue and units per category and purchase month."""
    items = item_categories(fact_items.where(F.col("date_key").isNotNull()), products)
    dk = F.col("date_key")
    return items.groupBy(
        "product_category_name",
        (dk / 10000).cast("int").alias("year"),
        ((dk / 100).cast("int") % 100).cast("int").alias("month"),
    ).agg(money_sum_or_zero("price").alias("revenue"), F.count(F.lit(1)).alias("items"))


CUBE = ("month_start", "customer_state", "product_category_name")


def sales_cube(fact_items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Items, revenue, orders and customers at every mix of purchase month, customer state and category.

    ``level`` names the dimensions that a row is split by (``total`` for
    none); the others are NULL. Items are first added up per order and
    category, so the eight levels multiply those rows and not single items.
    """
    people = customers.select("customer_id", "customer_unique_id", "customer_state")
    month = F.trunc(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"), "month")
    per_order = (
        item_categories(fact_items, products)
        .groupBy("order_id", "customer_id", month.alias("month_start"), "product_category_name")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
        .join(people, "customer_id", "left")
    )
    split = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    totals = per_order.cube(*CUBE).agg(
        split.alias("split"),
        F.sum("items").alias("items"),
        money_sum_or_zero("revenue").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_unique_id").alias("customers"),
    )
    level = F.when(F.col("split") == "", "total").otherwise(F.col("split"))
    return totals.select(level.alias("level"), *CUBE, "items", "revenue", "orders", "customers")
