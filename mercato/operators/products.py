"""Product and category reports over the item fact (one row is one unit sold)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.common import money_sum, money_sum_or_zero, pct, ratio, running_total, scalar, top_k
from mercato.operators.sales import item_categories


def top_categories_by_revenue(fact_items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with the highest item revenue."""
    per = item_categories(fact_items, products).groupBy("product_category_name").agg(
        money_sum_or_zero("price").alias("revenue"), F.count(F.lit(1)).alias("items")
    )
    order = [F.col("revenue").desc(), F.col("product_category_name").asc()]
    return top_k(per, order, n).select("rank", "product_category_name", "revenue", "items")


def top_categories_by_units(fact_items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling categories by units."""
    per = item_categories(fact_items, products).groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("items"), money_sum_or_zero("price").alias("revenue")
    )
    order = [F.col("items").desc(), F.col("product_category_name").asc()]
    return top_k(per, order, n).select("rank", "product_category_name", "items", "revenue")


def _sold(fact_items: DataFrame) -> DataFrame:
    return fact_items.where(F.col("product_id").isNotNull())


def avg_ticket_by_product(fact_items: DataFrame) -> DataFrame:
    """Units, revenue and mean item price of every product sold."""
    agg = _sold(fact_items).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"),
        money_sum("price").alias("revenue"),
        F.count("price").alias("_priced"),
    )
    return agg.select("product_id", "items", "revenue", ratio("revenue", "_priced").alias("avg_price"))


def top_products(fact_items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products by units, with their revenue."""
    per = _sold(fact_items).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"), money_sum_or_zero("price").alias("revenue")
    )
    order = [F.col("items").desc(), F.col("product_id").asc()]
    return top_k(per, order, n).select("rank", "product_id", "items", "revenue")


def item_ticket_distribution(fact_items: DataFrame, width: Decimal | float | str = Decimal("50.00")) -> DataFrame:
    """Histogram of item totals (price plus freight) in buckets of ``width``."""
    w = F.lit(Decimal(str(width))).cast("decimal(18,2)")
    if Decimal(str(width)) <= 0:
        raise ValueError("width must be positive")
    total = F.col("total_value")
    start = (F.floor(total / w) * w).cast("decimal(18,2)")
    return (
        fact_items.where(total.isNotNull())
        .groupBy(start.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("items"))
    )


def pareto_contribution(fact_items: DataFrame, products: DataFrame, by: str = "product_id") -> DataFrame:
    """Each product's (or category's) revenue share and cumulative share, largest first.

    The cumulative share is a running total in a global order, computed with
    range partitioning rather than one single-task window.
    """
    if by == "product_id":
        keyed = _sold(fact_items).select(F.col("product_id").alias("group_key"), "price")
    elif by == "category":
        keyed = item_categories(fact_items, products).select(
            F.col("product_category_name").alias("group_key"), "price"
        )
    else:
        raise ValueError("by must be 'product_id' or 'category'")
    per = keyed.groupBy("group_key").agg(money_sum_or_zero("price").alias("revenue"))
    total = scalar(per, F.sum("revenue"))
    order = [F.col("revenue").desc(), F.col("group_key").asc()]
    ranked = running_total(per, order, "revenue", "_cum", position="rank")
    return ranked.select(
        "group_key",
        "revenue",
        "rank",
        pct("revenue", total).alias("share_pct"),
        pct("_cum", total).alias("cumulative_pct"),
    )
