"""Data-quality reports on the raw and staged layers.

All checks are aggregations: counts per key, per value or per column, each
combined per task before any shuffle, so a key that holds a large share of
a table costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions import clean_city, trim_space
from mercato.operators.common import pct, scalar

# Natural keys of the raw tables, compared as raw text.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "product_category_name_translation": ("product_category_name",),
}

# References between raw tables: (child table, column, parent table, column).
REFERENCES = (
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
    ("order_payments", "order_id", "orders", "order_id"),
)

def clean_city_audit(raw_geolocation: DataFrame) -> DataFrame:
    """Each distinct raw geolocation city with its cleaned form and sample count."""
    return (
        raw_geolocation.groupBy("geolocation_city")
        .agg(F.count(F.lit(1)).alias("samples"))
        .select("geolocation_city", clean_city("geolocation_city").alias("cleaned"), "samples")
    )


def conversion_failures(table: str, raw: DataFrame, conversions: dict) -> DataFrame:
    """Per typed column: non-NULL raw values and those its conversion turns to NULL.

    ``conversions`` maps each typed column to the staging expression that
    converts it; one aggregation pass over the raw table counts every column.
    """
    aggs: list[Column] = []
    for c, convert in conversions.items():
        present = F.col(c).isNotNull()
        aggs.append(F.count_if(present).alias(f"_n_{c}"))
        aggs.append(F.count_if(present & convert(F.col(c)).isNull()).alias(f"_f_{c}"))
    totals = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', _n_{c}, _f_{c}" for c in conversions)
    return totals.selectExpr(
        f"'{table}' AS table_name", f"stack({len(conversions)}, {stack}) AS (column_name, raw_values, failed)"
    )


def type_conversion_audit(parts: list[DataFrame]) -> DataFrame:
    """Union of per-table conversion counts with the failure share."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "column_name",
        F.col("raw_values").cast("long").alias("raw_values"),
        F.col("failed").cast("long").alias("failed"),
        pct("failed", "raw_values").alias("failed_pct"),
    )


def duplicate_keys(table: str, raw: DataFrame) -> DataFrame:
    """Keys of ``table`` held by two or more rows, with copies and distinct versions.

    Whole rows are counted first, then rows per key: two partial aggregations,
    never a list of a key's rows.
    """
    keys = NATURAL_KEYS[table]
    cols = raw.columns
    rows = raw.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    per_row = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") >= 2)
        .select(
            F.lit(table).alias("table_name"),
            F.concat_ws("|", *[F.col(k) for k in keys]).alias("key_value"),
            F.col("copies").cast("long").alias("copies"),
            F.col("versions").cast("long").alias("versions"),
        )
    )


def orphan_references(child_name: str, child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Counts of child rows whose reference is NULL or points at no parent row.

    The child is reduced to one row per referenced value before the anti
    join, so a hot value costs one row.
    """
    values = child.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    orphans = values.where(F.col("_v").isNotNull()).join(parents, "_v", "left_anti")
    return values.agg(
        F.lit(f"{child_name}.{column}").alias("relation"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
    ).select(
        "relation",
        "child_rows",
        "null_rows",
        scalar(orphans, F.coalesce(F.sum("_n"), F.lit(0)).cast("long")).alias("orphan_rows"),
        scalar(orphans, F.count(F.lit(1))).alias("orphan_values"),
    )


def missing_category_translations(raw_products: DataFrame, lookup: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Product categories the lookup cannot translate, with their products and items."""
    key = "product_category_name"
    cats = raw_products.select("product_id", trim_space(F.col(key)).alias(key)).where(F.col(key).isNotNull())
    missing = cats.join(lookup.select(key), key, "left_anti")
    products = missing.groupBy(key).agg(F.count(F.lit(1)).alias("products"))
    ids = missing.where(F.col("product_id").isNotNull()).select(key, "product_id").distinct()
    per_product = raw_items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    items = ids.join(per_product, "product_id").groupBy(key).agg(F.sum("_n").alias("items"))
    return products.join(items, key, "left").select(
        key, "products", F.coalesce(F.col("items"), F.lit(0)).cast("long").alias("items")
    )


def reconciliation_check(spark, name: str, left: Column, right: Column) -> DataFrame:
    """One check row comparing two scalar values (NULL counts as 0)."""
    lv = F.coalesce(left, F.lit(0)).cast("decimal(38,2)")
    rv = F.coalesce(right, F.lit(0)).cast("decimal(38,2)")
    return spark.range(1).select(
        F.lit(name).alias("check_name"),
        lv.alias("left_value"),
        rv.alias("right_value"),
        (lv == rv).alias("matches"),
    )


def layer_reconciliation(spark, raw_tables: dict, staged_tables: dict, fact_orders: DataFrame,
                         fact_items: DataFrame, customers: DataFrame, linked_customers: DataFrame,
                         sellers: DataFrame, linked_sellers: DataFrame) -> DataFrame:
    """Checks that staging keeps row counts, both facts agree and links add no rows.

    Every value is a scalar aggregate; the checks are unioned into one small table.
    """
    def rows(df: DataFrame) -> Column:
        return scalar(df, F.count(F.lit(1)))

    checks = [
        reconciliation_check(spark, f"rows_{t}", rows(raw_tables[t]), rows(staged_tables[t]))
        for t in raw_tables
    ]
    checks.append(
        reconciliation_check(
            spark, "fact_revenue", scalar(fact_orders, F.sum("total_order_value")), scalar(fact_items, F.sum("price"))
        )
    )
    checks.append(
        reconciliation_check(spark, "fact_items", scalar(fact_orders, F.sum("total_items")), rows(fact_items))
    )
    checks.append(reconciliation_check(spark, "customer_link", rows(customers), rows(linked_customers)))
    checks.append(reconciliation_check(spark, "seller_link", rows(sellers), rows(linked_sellers)))
    return reduce(DataFrame.unionByName, checks)
