"""Prediction jobs over the warehouse built from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import models as m
from mercato.plans.layers import Layers


def _features(w: Layers) -> DataFrame:
    return m.order_features(
        w.fact_orders, w.current_orders, w.fact_order_items, w.dim_product, w.products, w.dim_customer, w.dim_seller
    )


def late_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance that a delivered order arrives late, from facts known at purchase."""
    return m.late_delivery_model(_features(Layers(spark, root)))


def low_review_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance that an order's review is low (2 or less), from delivery outcome and contents."""
    return m.low_review_model(_features(Layers(spark, root)))


def repeat_purchase_model(spark: SparkSession, root: str, cutoff=None, horizon_days: int = 180) -> DataFrame:
    """Which customers buy again within ``horizon_days`` after ``cutoff``, from their history before it."""
    w = Layers(spark, root)
    return m.repeat_purchase_model(w.fact_orders, w.dim_customer, w.order_reviews, cutoff, horizon_days)
