"""Staging to warehouse: five dimensions, two facts and the location links.

Deduplication everywhere uses ``groupBy(key).agg(min(struct(...)))``: a
repeatable choice (struct order compares field by field, NULLs first) that is
aggregated partially before the shuffle, so a key repeated millions of times
never lands whole in one task the way a ``row_number`` window would put it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import date_key

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDER_TIME_COLUMNS = ORDER_COLUMNS[3:]
# The current row of an order, and the kept row of an item, is the smallest by these expressions in turn, NULLs first.
ORDER_CHOICE = (
    "-(" + " + ".join(f"CAST(`{c}` IS NOT NULL AS INT)" for c in ORDER_TIME_COLUMNS) + ")",
    "order_status",
    "customer_id",
    *ORDER_TIME_COLUMNS,
)
ITEM_CHOICE = ("product_id", "seller_id", "price", "freight_value", "shipping_limit_date")

# The calendar the warehouse covers.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2020, 12, 31)

UNKNOWN_CATEGORY = "unknown"


def _pick_min(df: DataFrame, keys: list[str], ordered: list[str], rest: list[str]) -> DataFrame:
    """One row per ``keys``: the row smallest by ``ordered`` (SQL expressions, NULLs first)."""
    # A column that decides and is returned travels once.
    pairs = [(expr if expr in rest else f"_o{i}", expr) for i, expr in enumerate(ordered)]
    pairs += [(c, f"`{c}`") for c in rest if c not in ordered]
    packed = F.expr("min(named_struct(" + ", ".join(f"'{name}', {expr}" for name, expr in pairs) + "))")
    return df.groupBy(*keys).agg(packed.alias("_best")).selectExpr(*keys, *[f"_best.`{c}` AS `{c}`" for c in rest])


def current_orders(staged_orders: DataFrame) -> DataFrame:
    """Each order's current row among its staged versions.

    The current row has the most non-NULL values among the five time columns,
    then the smallest status, then the smallest other values in column order,
    NULLs first. Rows without an order id are dropped. The choice depends on
    the set of versions only, never on their arrival order.
    """
    rest = list(ORDER_COLUMNS[1:])
    return _pick_min(
        staged_orders.where(F.col("order_id").isNotNull()),
        ["order_id"],
        list(ORDER_CHOICE),
        rest,
    )


def unique_items(staged_items: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (order id, item id): the version smallest by product, seller, price, freight, shipping limit.

    Copies of an item are combined in each task before the shuffle. ``extra``
    names further columns of that version to return.
    """
    return _pick_min(
        staged_items.where(F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull()),
        ["order_id", "order_item_id"],
        list(ITEM_CHOICE),
        ["product_id", "seller_id", "price", "freight_value", *extra],
    )


def fact_order_items(staged_items: DataFrame, current: DataFrame) -> DataFrame:
    """One row per sold item (order id, item id) of an order with a current row.

    A repeated item keeps the version smallest by product, seller, price,
    freight and shipping limit. ``customer_id`` and ``date_key`` come from the
    current order; ``total_value`` is price plus freight.
    """
    items = unique_items(staged_items)
    orders = current.select(
        "order_id", "customer_id", date_key("order_purchase_timestamp").alias("date_key")
    )
    return items.join(orders, "order_id").select(
        "order_id",
        F.col("order_item_id").cast("int").alias("order_item_id"),
        "product_id",
        "seller_id",
        "customer_id",
        "date_key",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).cast("decimal(18,2)").alias("total_value"),
    )


def order_review_scores(staged_reviews: DataFrame) -> DataFrame:
    """Mean score per order, each distinct (review id, score) counted once."""
    return (
        staged_reviews.where(F.col("order_id").isNotNull() & F.col("review_score").isNotNull())
        .select("order_id", "review_id", "review_score")
        .distinct()
        .groupBy("order_id")
        .agg(F.avg(F.col("review_score").cast("double")).alias("avg_review_score"))
    )


def fact_orders(
    current: DataFrame,
    item_fact: DataFrame,
    staged_reviews: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """One row per current order with at least one item fact row.

    Items and reviews are each reduced to one row per order before joining,
    so neither multiplies the other. ``customers`` is the customer dimension.
    ``item_fact`` may be the item fact or the unique staged items: the join
    with ``current`` keeps only items of orders with a current row either way,
    so the orders need not be read a second time.
    """
    totals = item_fact.groupBy("order_id").agg(
        F.sum("price").cast("decimal(18,2)").alias("total_order_value"),
        F.sum("freight_value").cast("decimal(18,2)").alias("total_freight"),
        F.count(F.lit(1)).alias("total_items"),
    )
    people = customers.select("customer_id", "customer_unique_id")
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date").cast("date")
    return (
        current.join(totals, "order_id")
        .join(order_review_scores(staged_reviews), "order_id", "left")
        .join(people, "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            "customer_unique_id",
            "order_status",
            "order_purchase_timestamp",
            date_key(purchase).alias("date_key"),
            "total_order_value",
            "total_freight",
            "total_items",
            F.datediff(delivered, purchase.cast("date")).alias("delivery_days"),
            F.datediff(delivered, F.col("order_estimated_delivery_date")).alias("delivery_delay"),
            "avg_review_score",
        )
    )


def dim_customer(staged_customers: DataFrame) -> DataFrame:
    """One row per customer id: the smallest version by person, zip, city, state."""
    rest = ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
    return _pick_min(
        staged_customers.where(F.col("customer_id").isNotNull()), ["customer_id"], rest, rest
    )


def dim_seller(staged_sellers: DataFrame) -> DataFrame:
    """One row per seller id: the smallest version by zip, city, state."""
    rest = ["seller_zip_code_prefix", "seller_city", "seller_state"]
    return _pick_min(staged_sellers.where(F.col("seller_id").isNotNull()), ["seller_id"], rest, rest)


def dim_product(staged_products: DataFrame) -> DataFrame:
    """One row per product id with its smallest English category, ``unknown`` if none."""
    picked = _pick_min(
        staged_products.where(F.col("product_id").isNotNull()),
        ["product_id"],
        ["product_category_name"],
        ["product_category_name"],
    )
    category = F.coalesce("product_category_name", F.lit(UNKNOWN_CATEGORY))
    return picked.select("product_id", category.alias("product_category_name"))


def location_key(zip_code: Column, city: Column, state: Column) -> Column:
    """Text key of a (zip, city, state) triple; NULL parts differ from any text."""
    return F.md5(F.to_json(F.array(zip_code, city, state)))


def dim_location(staged_geolocation: DataFrame) -> DataFrame:
    """One row per (zip prefix, city, state) with mean coordinates and sample count."""
    g = staged_geolocation
    return (
        g.groupBy(
            F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
            F.col("geolocation_city").alias("city"),
            F.col("geolocation_state").alias("state"),
        )
        .agg(
            F.avg("geolocation_lat").cast("double").alias("latitude"),
            F.avg("geolocation_lng").cast("double").alias("longitude"),
            F.count(F.lit(1)).alias("samples"),
        )
        .select(
            location_key(F.col("zip_code_prefix"), F.col("city"), F.col("state")).alias("location_key"),
            "zip_code_prefix",
            "city",
            "state",
            "latitude",
            "longitude",
            "samples",
        )
    )


def best_locations(locations: DataFrame) -> DataFrame:
    """The best location of each zip prefix: most samples, then smallest city and state, NULLs last."""
    best = F.min(
        F.struct(
            (-F.col("samples")).alias("s"),
            F.col("city").isNull().alias("cn"),
            F.col("city").alias("c"),
            F.col("state").isNull().alias("sn"),
            F.col("state").alias("st"),
            F.col("location_key").alias("k"),
        )
    )
    return (
        locations.where(F.col("zip_code_prefix").isNotNull())
        .groupBy("zip_code_prefix")
        .agg(best.alias("b"))
        .select(
            "zip_code_prefix",
            F.col("b.k").alias("location_key"),
            F.col("b.c").alias("location_city"),
            F.col("b.st").alias("location_state"),
        )
    )


def link_location(dim: DataFrame, zip_column: str, locations: DataFrame) -> DataFrame:
    """Add the best location of each row's zip prefix; adds or removes no rows."""
    best = best_locations(locations).withColumnRenamed("zip_code_prefix", "_zip")
    return dim.join(best, dim[zip_column] == best["_zip"], "left").select(
        *dim.columns, "location_key", "location_city", "location_state"
    )


def link_customer_location(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension with the best location of each customer's zip."""
    return link_location(customers, "customer_zip_code_prefix", locations)


def link_seller_location(sellers: DataFrame, locations: DataFrame) -> DataFrame:
    """The seller dimension with the best location of each seller's zip."""
    return link_location(sellers, "seller_zip_code_prefix", locations)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar, one row per day from ``start`` to ``end``; ``date_key`` is yyyyMMdd."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    )
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_key"),
        "date",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "MMMM").alias("month_name"),
        (F.weekday(d) + 1).alias("weekday"),
    )
