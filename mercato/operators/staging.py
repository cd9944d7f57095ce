"""Raw to staging: type, round and clean each table, one projection per table.

Every stage keeps one row per raw row (repeats included) except the category
lookup, which is reduced to one row per key so translating products can never
multiply them. Conversions never fail a job: a value that does not convert
becomes NULL (see ``mercato.functions.convert``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import (
    clean_city,
    display_city,
    expand_state,
    strip_invisible,
    trim_space,
    to_coordinate,
    to_count,
    to_date,
    to_money,
    to_time,
)

# Numeric product attributes and the number of digits each may hold.
PRODUCT_NUMBERS: dict[str, int] = {
    "product_name_lenght": 3,
    "product_description_lenght": 5,
    "product_photos_qty": 3,
    "product_weight_g": 5,
    "product_length_cm": 3,
    "product_height_cm": 3,
    "product_width_cm": 3,
}

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)


def stage_customers(raw: DataFrame) -> DataFrame:
    """Display-format cities and full state names; ids and zips unchanged."""
    return raw.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        display_city("customer_city").alias("customer_city"),
        expand_state("customer_state").alias("customer_state"),
    )


def stage_sellers(raw: DataFrame) -> DataFrame:
    """Display-format cities and full state names; ids and zips unchanged."""
    return raw.select(
        "seller_id",
        "seller_zip_code_prefix",
        display_city("seller_city").alias("seller_city"),
        expand_state("seller_state").alias("seller_state"),
    )


def stage_geolocation(raw: DataFrame) -> DataFrame:
    """Decimal coordinates, repaired and display-formatted cities, state names."""
    return raw.select(
        "geolocation_zip_code_prefix",
        to_coordinate("geolocation_lat").alias("geolocation_lat"),
        to_coordinate("geolocation_lng").alias("geolocation_lng"),
        display_city(clean_city("geolocation_city")).alias("geolocation_city"),
        expand_state("geolocation_state").alias("geolocation_state"),
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Typed item sequence and shipping limit; price and freight in cents."""
    return raw.select(
        "order_id",
        to_count("order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        to_time("shipping_limit_date").alias("shipping_limit_date"),
        to_money("price").alias("price"),
        to_money("freight_value").alias("freight_value"),
    )


def stage_order_payments(raw: DataFrame) -> DataFrame:
    """Typed payment sequence, installments and value."""
    return raw.select(
        "order_id",
        to_count("payment_sequential").alias("payment_sequential"),
        "payment_type",
        to_count("payment_installments").alias("payment_installments"),
        to_money("payment_value").alias("payment_value"),
    )


def stage_order_reviews(raw: DataFrame) -> DataFrame:
    """Typed score and scrubbed creation and answer times; text kept whole."""
    return raw.select(
        "review_id",
        "order_id",
        to_count("review_score").alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        to_time("review_creation_date").alias("review_creation_date"),
        to_time("review_answer_timestamp").alias("review_answer_timestamp"),
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    """Four typed event times and the estimated delivery date."""
    return raw.select(
        "order_id",
        "customer_id",
        "order_status",
        *[to_time(c).alias(c) for c in ORDER_TIMES],
        to_date("order_estimated_delivery_date").alias("order_estimated_delivery_date"),
    )


def stage_category_translation(
    raw: DataFrame,
    additions: Iterable[tuple[str, str]] | DataFrame | None = None,
    spark: SparkSession | None = None,
) -> DataFrame:
    """Completed category lookup: one English name per Portuguese category.

    Both columns lose control and format characters and are trimmed; a
    repeated key keeps its smallest English name; NULL keys are dropped.
    ``additions`` (pairs or a two-column DataFrame) fill in keys the file
    lacks and never override it.
    """
    key, english = "product_category_name", "product_category_name_english"
    lookup = (
        raw.select(strip_invisible(key).alias(key), strip_invisible(english).alias(english))
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(english).alias(english))
    )
    if additions is None:
        return lookup
    if not isinstance(additions, DataFrame):
        pairs = list(additions)
        if not pairs:
            return lookup
        session = spark or raw.sparkSession
        additions = session.createDataFrame(pairs, f"{key} string, {english} string")
    extra = (
        additions.select(strip_invisible(key).alias(key), strip_invisible(english).alias(english))
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(english).alias(english))
        .join(lookup.select(key), key, "left_anti")
    )
    return lookup.unionByName(extra)


def stage_products(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Typed numeric attributes and the English category in place of the original.

    ``lookup`` is the staged category lookup (one row per key). The product's
    category is trimmed to match a key; without a translation the original
    text stays.
    """
    key, english = "product_category_name", "product_category_name_english"
    names = lookup.select(F.col(key).alias("_key"), F.col(english).alias("_english"))
    joined = raw.join(names, trim_space(raw[key]) == names["_key"], "left")
    return joined.select(
        "product_id",
        F.coalesce(F.col("_english"), raw[key]).alias(key),
        *[to_count(c, digits).alias(c) for c, digits in PRODUCT_NUMBERS.items()],
    )


def _count(digits: int):
    return lambda c: to_count(c, digits)


# Typed columns of each staged table and the rule that converts each one.
CONVERSIONS: dict[str, dict] = {
    "orders": {**{c: to_time for c in ORDER_TIMES}, "order_estimated_delivery_date": to_date},
    "order_items": {
        "order_item_id": _count(3),
        "shipping_limit_date": to_time,
        "price": to_money,
        "freight_value": to_money,
    },
    "order_payments": {
        "payment_sequential": _count(3),
        "payment_installments": _count(3),
        "payment_value": to_money,
    },
    "order_reviews": {
        "review_score": _count(3),
        "review_creation_date": to_time,
        "review_answer_timestamp": to_time,
    },
    "products": {c: _count(d) for c, d in PRODUCT_NUMBERS.items()},
    "geolocation": {"geolocation_lat": to_coordinate, "geolocation_lng": to_coordinate},
}


STAGERS = {
    "customers": stage_customers,
    "geolocation": stage_geolocation,
    "order_items": stage_order_items,
    "order_payments": stage_order_payments,
    "order_reviews": stage_order_reviews,
    "orders": stage_orders,
    "sellers": stage_sellers,
}
