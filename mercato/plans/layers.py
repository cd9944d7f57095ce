"""Lazy access to every layer built from one landing folder.

``Layers(spark, root)`` reads the nine raw tables below ``root`` and exposes
the staged tables, dimensions and facts as properties. Nothing runs until an
action: each property returns a DataFrame whose plan Catalyst optimises as a
whole, pruning columns down to the Parquet scan. A property is built once per
``Layers`` object, so reports that share a fact share one plan fragment.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import staging as stg
from mercato.operators import warehouse as dw
from mercato.plans.storage import read_table
from mercato.sources.raw import read_raw


class Layers:
    """Raw, staging and warehouse DataFrames over the tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, category_additions=None):
        self.spark = spark
        self.root = root
        self.category_additions = category_additions

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.root, table)

    # staging
    @cached_property
    def category_translation(self) -> DataFrame:
        return stg.stage_category_translation(
            self.raw("product_category_name_translation"), self.category_additions, self.spark
        )

    @cached_property
    def customers(self) -> DataFrame:
        return stg.stage_customers(self.raw("customers"))

    @cached_property
    def sellers(self) -> DataFrame:
        return stg.stage_sellers(self.raw("sellers"))

    @cached_property
    def geolocation(self) -> DataFrame:
        return stg.stage_geolocation(self.raw("geolocation"))

    @cached_property
    def order_items(self) -> DataFrame:
        return stg.stage_order_items(self.raw("order_items"))

    @cached_property
    def order_payments(self) -> DataFrame:
        return stg.stage_order_payments(self.raw("order_payments"))

    @cached_property
    def order_reviews(self) -> DataFrame:
        return stg.stage_order_reviews(self.raw("order_reviews"))

    @cached_property
    def orders(self) -> DataFrame:
        return stg.stage_orders(self.raw("orders"))

    @cached_property
    def products(self) -> DataFrame:
        return stg.stage_products(self.raw("products"), self.category_translation)

    def staged(self, table: str) -> DataFrame:
        """Staged table by its raw name."""
        if table == "product_category_name_translation":
            return self.category_translation
        return getattr(self, table)

    # warehouse
    @cached_property
    def current_orders(self) -> DataFrame:
        return dw.current_orders(self.orders)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dw.dim_customer(self.customers)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return dw.dim_seller(self.sellers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dw.dim_product(self.products)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dw.dim_location(self.geolocation)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dw.dim_date(self.spark)

    @cached_property
    def customer_locations(self) -> DataFrame:
        return dw.link_customer_location(self.dim_customer, self.dim_location)

    @cached_property
    def seller_locations(self) -> DataFrame:
        return dw.link_seller_location(self.dim_seller, self.dim_location)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return dw.fact_order_items(self.order_items, self.current_orders)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return dw.fact_orders(
            self.current_orders, dw.unique_items(self.order_items), self.order_reviews, self.dim_customer
        )


class StoredWarehouse:
    """The tables that ``build_warehouse`` wrote below ``root``, under the names that ``Layers`` gives them.

    Reports take it in place of a landing folder and then read these tables
    only. Reports on rows that the warehouse does not keep (payments, orders
    without items) need the landing folder.
    """

    TABLES = ("dim_customer", "dim_product", "dim_seller", "dim_location", "dim_date", "fact_orders", "fact_order_items")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in self.TABLES:
            raise AttributeError(f"a stored warehouse has no {name}")
        return read_table(self.spark, f"{self.root}/{name}")

    # The stored dimensions carry their locations.
    @property
    def customer_locations(self) -> DataFrame:
        return self.dim_customer

    @property
    def seller_locations(self) -> DataFrame:
        return self.dim_seller


def tables_of(spark: SparkSession, source: str | StoredWarehouse) -> Layers | StoredWarehouse:
    """The tables of a landing folder, or the stored warehouse itself."""
    return source if isinstance(source, StoredWarehouse) else Layers(spark, source)
