"""Products bought together: pairs, frequent itemsets and co-purchase clusters.

A basket is the set of distinct products of one order in the item fact.
Several units of one product in an order count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.components import connected_components
from mercato.plans.storage import saved


def basket_rows(fact_items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs with a product."""
    return fact_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()


def market_basket_pairs(fact_items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Unordered pairs of different products held together by at least ``min_orders`` orders.

    Orders with a single product hold no pair, so they go first. A pair can
    only reach ``min_orders`` if both of its products do, so baskets are then
    cut to products bought in that many of these orders (the a-priori rule)
    before pairing products within each order. Pairs are then counted with a
    combining aggregation.
    """
    items = fact_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").repartition("order_id")
    order = Window.partitionBy("order_id")
    several = F.min("product_id").over(order) < F.max("product_id").over(order)
    rows = saved(items.distinct().withColumn("_several", several).where("_several").select("order_id", "product_id"), "baskets")
    frequent = (
        rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_orders).select("product_id")
    )
    kept = rows.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    return (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def frequent_itemsets(fact_items: DataFrame, min_orders: int = 20) -> DataFrame:
    """Sets of two or more products contained in at least ``min_orders`` baskets.

    Sets grow by one product at a time. Each basket keeps the frequent sets it
    holds; two of them that differ in their last product only make a candidate,
    and candidates are counted over all baskets. A set can only be frequent if
    both of these are, so rare products never meet. All steps are joins and
    counts; no list of products or sets leaves the cluster.
    """
    one = basket_rows(fact_items)
    often = lambda sets, keys: sets.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    kept = one.join(often(one, ["product_id"]), "product_id", "left_semi")
    held = saved(kept.select("order_id", F.array().cast("array<string>").alias("start"), F.col("product_id").alias("last")), "itemset-baskets")
    items = F.concat("start", F.array("last"))
    found = saved(held.limit(0).select(items.alias("items"), F.lit(0).cast("long").alias("orders")), "itemsets")
    while True:
        longer = held.withColumnRenamed("last", "next")
        candidates = held.join(longer, ["order_id", "start"]).where(F.col("last") < F.col("next"))
        candidates = candidates.select("order_id", items.alias("start"), F.col("next").alias("last"))
        counts = saved(often(candidates, ["start", "last"]), "itemset-counts")
        if counts.isEmpty():
            return found.select("items", F.size("items").cast("int").alias("size"), "orders")
        found = found.union(counts.select(items.alias("items"), "orders"))
        held = saved(candidates.join(counts, ["start", "last"], "left_semi").select("order_id", "start", "last"), "itemset-baskets")


def co_purchase_edges(fact_items: DataFrame) -> DataFrame:
    """Links that connect every product of an order to the order's smallest product.

    A star per order keeps the links linear in basket size while leaving
    exactly the same products connected as linking every pair would.
    """
    rows = basket_rows(fact_items)
    first = rows.groupBy("order_id").agg(F.min("product_id").alias("dst"))
    return (
        rows.join(first, "order_id")
        .where(F.col("product_id") != F.col("dst"))
        .select(F.col("product_id").alias("src"), "dst")
        .distinct()
    )


def product_co_purchase_components(fact_items: DataFrame) -> DataFrame:
    """Every product with the smallest product id of its co-purchase cluster and the cluster size."""
    nodes = basket_rows(fact_items).select(F.col("product_id").alias("id")).distinct()
    linked = connected_components(co_purchase_edges(fact_items))
    comp = saved(
        nodes.join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("component")), "co-purchase"
    )
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("product_id"), F.col("component").alias("component_id"), "component_size"
    )
