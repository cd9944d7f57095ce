"""Staged and warehouse tables built from a landing folder of raw tables.

Each function takes a session and the folder holding the raw tables, writes
the table (replacing an earlier run's output, so a rerun gives the same
table) and returns it read back. ``out_dir`` defaults to a fixed folder for
``root`` below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.plans.jobs import write_table
from mercato.plans.layers import Layers
from mercato.plans.storage import stable_dir
from mercato.plans.warehouse_sql import WAREHOUSE_SQL

# DuckDB statements of each table over the raw tables (see warehouse_sql).
STAGED_CUSTOMERS_SQL = WAREHOUSE_SQL + "SELECT * FROM stg_customers"
STAGED_SELLERS_SQL = WAREHOUSE_SQL + "SELECT * FROM stg_sellers"
STAGED_GEOLOCATION_SQL = WAREHOUSE_SQL + "SELECT * FROM stg_geolocation"
STAGED_ORDER_ITEMS_SQL = WAREHOUSE_SQL + "SELECT * FROM stg_order_items"
STAGED_ORDER_PAYMENTS_SQL = WAREHOUSE_SQL + "SELECT * FROM stg_order_payments"
STAGED_ORDER_REVIEWS_SQL = WAREHOUSE_SQL + "SELECT * FROM stg_order_reviews"
STAGED_ORDERS_SQL = WAREHOUSE_SQL + "SELECT * FROM stg_orders"
STAGED_PRODUCTS_SQL = WAREHOUSE_SQL + "SELECT * FROM stg_products"
STAGED_CATEGORY_TRANSLATION_SQL = WAREHOUSE_SQL + "SELECT * FROM stg_category_translation"
CUSTOMER_DIMENSION_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_customer"
PRODUCT_DIMENSION_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_product"
SELLER_DIMENSION_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_seller"
LOCATION_DIMENSION_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_location"
LINKED_CUSTOMERS_SQL = WAREHOUSE_SQL + "SELECT * FROM link_customer_location"
LINKED_SELLERS_SQL = WAREHOUSE_SQL + "SELECT * FROM link_seller_location"
ITEM_FACT_SQL = WAREHOUSE_SQL + "SELECT * FROM fact_order_items"
ORDER_FACT_SQL = WAREHOUSE_SQL + "SELECT * FROM fact_orders"


def _stored(spark: SparkSession, root: str, name: str, df: DataFrame, out_dir: str | None) -> DataFrame:
    """Write ``df`` as table ``name`` and return the written table."""
    path = f"{out_dir or stable_dir(spark, 'tables', root)}/{name}"
    write_table(df, path)
    return spark.read.parquet(path)


def stage_customers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Display-format cities and full state names; ids and zips unchanged."""
    return _stored(spark, root, "stage_customers", Layers(spark, root).customers, out_dir)


def stage_sellers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Display-format cities and full state names; ids and zips unchanged."""
    return _stored(spark, root, "stage_sellers", Layers(spark, root).sellers, out_dir)


def stage_geolocation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Decimal coordinates, repaired and display-formatted cities, state names."""
    return _stored(spark, root, "stage_geolocation", Layers(spark, root).geolocation, out_dir)


def stage_order_items(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed item sequence and shipping limit; price and freight in cents."""
    return _stored(spark, root, "stage_order_items", Layers(spark, root).order_items, out_dir)


def stage_order_payments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed payment sequence, installments and value."""
    return _stored(spark, root, "stage_order_payments", Layers(spark, root).order_payments, out_dir)


def stage_order_reviews(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed score and scrubbed creation and answer times; text kept whole."""
    return _stored(spark, root, "stage_order_reviews", Layers(spark, root).order_reviews, out_dir)


def stage_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Four typed event times and the estimated delivery date."""
    return _stored(spark, root, "stage_orders", Layers(spark, root).orders, out_dir)


def stage_products(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed numeric attributes and the English category in place of the original."""
    return _stored(spark, root, "stage_products", Layers(spark, root).products, out_dir)


def stage_category_translation(
    spark: SparkSession, root: str, additions=None, out_dir: str | None = None
) -> DataFrame:
    """Completed category lookup: one English name per Portuguese category."""
    lookup = Layers(spark, root, category_additions=additions).category_translation
    return _stored(spark, root, "stage_category_translation", lookup, out_dir)


def dim_customer(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per customer id: the smallest version by person, zip, city, state."""
    return _stored(spark, root, "dim_customer", Layers(spark, root).dim_customer, out_dir)


def dim_product(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per product id with its smallest English category, ``unknown`` if none."""
    return _stored(spark, root, "dim_product", Layers(spark, root).dim_product, out_dir)


def dim_seller(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per seller id: the smallest version by zip, city, state."""
    return _stored(spark, root, "dim_seller", Layers(spark, root).dim_seller, out_dir)


def dim_location(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per (zip prefix, city, state) with mean coordinates and sample count."""
    return _stored(spark, root, "dim_location", Layers(spark, root).dim_location, out_dir)


def dim_date(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Calendar, one row per day of the warehouse's years; ``date_key`` is yyyyMMdd."""
    return _stored(spark, root, "dim_date", Layers(spark, root).dim_date, out_dir)


def link_customer_location(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The customer dimension with the best location of each customer's zip."""
    return _stored(spark, root, "link_customer_location", Layers(spark, root).customer_locations, out_dir)


def link_seller_location(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The seller dimension with the best location of each seller's zip."""
    return _stored(spark, root, "link_seller_location", Layers(spark, root).seller_locations, out_dir)


def fact_order_items(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per sold item (order id, item id) of an order with a current row."""
    return _stored(spark, root, "fact_order_items", Layers(spark, root).fact_order_items, out_dir)


def fact_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per current order with at least one item fact row."""
    return _stored(spark, root, "fact_orders", Layers(spark, root).fact_orders, out_dir)
