"""Seller reports: revenue, punctuality, geography and distance to buyers.

One seller may hold a large share of all items; every per-seller figure is
an aggregation combined per task before the shuffle, and per-order figures
are first reduced to distinct (seller, order) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.common import money_sum_or_zero, pct, scalar, top_k

EARTH_RADIUS_KM = 6371.0

# Distance bands in km: (label, lower bound inclusive, upper bound exclusive).
DISTANCE_BANDS = (
    ("0-50", 0.0, 50.0),
    ("50-200", 50.0, 200.0),
    ("200-500", 200.0, 500.0),
    ("500-1000", 500.0, 1000.0),
    ("1000+", 1000.0, None),
)


def _selling(fact_items: DataFrame) -> DataFrame:
    return fact_items.where(F.col("seller_id").isNotNull())


def top_sellers(fact_items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest item revenue."""
    per = _selling(fact_items).groupBy("seller_id").agg(
        money_sum_or_zero("price").alias("revenue"),
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
    )
    order = [F.col("revenue").desc(), F.col("seller_id").asc()]
    return top_k(per, order, n).select("rank", "seller_id", "revenue", "items", "orders")


def seller_orders(fact_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Distinct (seller, order) pairs with the order's delivery and review measures."""
    # Dealt out by order at once, the items need not move again to meet their order.
    pairs = _selling(fact_items).select("seller_id", "order_id").repartition("order_id").distinct()
    measures = fact_orders.select("order_id", "delivery_days", "delivery_delay", "avg_review_score")
    return pairs.join(measures, "order_id")


def worst_delivery_sellers(fact_items: DataFrame, fact_orders: DataFrame, n: int = 10, min_orders: int = 1) -> DataFrame:
    """Sellers whose delivered orders arrive latest against the estimate, each order once."""
    per = (
        seller_orders(fact_items, fact_orders)
        .where(F.col("delivery_delay").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.avg(F.col("delivery_delay").cast("double")).alias("avg_delay"),
            F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"),
        )
        .where(F.col("delivered_orders") >= min_orders)
    )
    order = [F.col("avg_delay").desc(), F.col("seller_id").asc()]
    return top_k(per, order, n).select("rank", "seller_id", "delivered_orders", "avg_delay", "avg_delivery_days")


def seller_scorecard(fact_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """One row per seller: revenue, volume, punctuality and review score."""
    sales = _selling(fact_items).groupBy("seller_id").agg(
        money_sum_or_zero("price").alias("revenue"),
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
    )
    delay = F.col("delivery_delay")
    service = (
        seller_orders(fact_items, fact_orders)
        .groupBy("seller_id")
        .agg(
            F.count(delay).alias("delivered_orders"),
            F.count_if(delay > 0).alias("_late"),
            F.avg("avg_review_score").alias("avg_review_score"),
        )
    )
    return sales.join(service, "seller_id", "left").select(
        "seller_id",
        "revenue",
        "items",
        "orders",
        F.coalesce("delivered_orders", F.lit(0)).alias("delivered_orders"),
        pct("_late", "delivered_orders").alias("late_pct"),
        "avg_review_score",
    )


def seller_distribution(sellers: DataFrame) -> DataFrame:
    """Number and share of sellers per seller state and city."""
    total = scalar(sellers, F.count(F.lit(1)))
    return (
        sellers.groupBy("seller_state", "seller_city")
        .agg(F.count(F.lit(1)).alias("sellers"))
        .select("seller_state", "seller_city", "sellers", pct("sellers", total).alias("share_pct"))
    )


def seller_customer_state_flows(fact_items: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Items, revenue and freight from each seller state to each customer state."""
    s = sellers.select("seller_id", "seller_state")
    c = customers.select("customer_id", "customer_state")
    return (
        fact_items.join(s, "seller_id", "left")
        .join(c, "customer_id", "left")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("items"),
            money_sum_or_zero("price").alias("revenue"),
            money_sum_or_zero("freight_value").alias("freight"),
        )
    )


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def distance_band(km: Column) -> Column:
    expr = None
    for label, low, high in DISTANCE_BANDS:
        cond = km >= low if high is None else (km >= low) & (km < high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def seller_customer_distance(
    fact_items: DataFrame,
    fact_orders: DataFrame,
    linked_sellers: DataFrame,
    linked_customers: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Freight and delivery time by distance band between seller and buyer locations."""
    points = locations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "location_key", "latitude", "longitude"
    )
    s_pts = linked_sellers.join(points, "location_key").select(
        "seller_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lng")
    )
    c_pts = linked_customers.join(points, "location_key").select(
        "customer_id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lng")
    )
    days = fact_orders.select("order_id", "delivery_days")
    items = (
        fact_items.select("order_id", "seller_id", "customer_id", "freight_value")
        .join(s_pts, "seller_id")
        .join(c_pts, "customer_id")
        .join(days, "order_id", "left")
        .withColumn("distance_km", great_circle_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")))
    )
    return items.groupBy(distance_band(F.col("distance_km")).alias("band")).agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("distance_km").alias("avg_distance_km"),
        F.avg(F.col("freight_value").cast("double")).alias("avg_freight"),
        F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"),
    )
