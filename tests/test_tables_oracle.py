"""Staged tables, dimensions and facts agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from mercato.plans import tables
from tests.oracle import check

CASES = [
    ("stage_customers", tables.STAGED_CUSTOMERS_SQL),
    ("stage_sellers", tables.STAGED_SELLERS_SQL),
    ("stage_geolocation", tables.STAGED_GEOLOCATION_SQL),
    ("stage_order_items", tables.STAGED_ORDER_ITEMS_SQL),
    ("stage_order_payments", tables.STAGED_ORDER_PAYMENTS_SQL),
    ("stage_order_reviews", tables.STAGED_ORDER_REVIEWS_SQL),
    ("stage_orders", tables.STAGED_ORDERS_SQL),
    ("stage_products", tables.STAGED_PRODUCTS_SQL),
    ("stage_category_translation", tables.STAGED_CATEGORY_TRANSLATION_SQL),
    ("dim_customer", tables.CUSTOMER_DIMENSION_SQL),
    ("dim_product", tables.PRODUCT_DIMENSION_SQL),
    ("dim_seller", tables.SELLER_DIMENSION_SQL),
    ("dim_location", tables.LOCATION_DIMENSION_SQL),
    ("link_customer_location", tables.LINKED_CUSTOMERS_SQL),
    ("link_seller_location", tables.LINKED_SELLERS_SQL),
    ("fact_order_items", tables.ITEM_FACT_SQL),
    ("fact_orders", tables.ORDER_FACT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_table_matches_sql(spark, request, scale, name, sql):
    root = request.getfixturevalue(scale)
    df = getattr(tables, name)(spark, root)
    assert check(df, root, sql, rel=1e-9) == []
