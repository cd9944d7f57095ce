"""Predictive models on the warehouse, trained and scored with Spark ML.

Each model builds one feature row per order (or per customer) with
DataFrame aggregations, fits a gradient-boosted tree classifier on the
training rows and scores the held-out rows. Training and scoring run on the
cluster; nothing is collected. The held-out split is by id: orders whose id
ends in 0, 1 or 2 are never seen in training.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.common import scalar
from mercato.plans.storage import saved

HELD_OUT_ENDINGS = ("0", "1", "2")
MISSING = -1.0


def held_out(id_col: str) -> Column:
    """True for ids ending in 0, 1 or 2."""
    return F.substring(F.col(id_col), -1, 1).isin(*HELD_OUT_ENDINGS)


def _num(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("double"), F.lit(MISSING))


def fit_and_score(
    train: DataFrame,
    test: DataFrame,
    numeric: list[str],
    categorical: list[str],
    label: str,
    id_col: str,
    out: str,
    max_iter: int = 40,
    max_depth: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Fit a boosted-tree classifier on ``train`` and return ``id_col`` and ``out`` (P(label=1)) for ``test``."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in categorical],
        outputCols=[f"{c}__vec" for c in categorical],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=numeric + [f"{c}__vec" for c in categorical], outputCol="features", handleInvalid="keep"
    )
    gbt = GBTClassifier(
        labelCol=label, featuresCol="features", maxIter=max_iter, maxDepth=max_depth, seed=seed, stepSize=0.1
    )
    stages = [*indexers, encoder, assembler, gbt] if categorical else [assembler, gbt]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    return scored.select(id_col, vector_to_array("probability")[1].alias(out))


def order_features(
    fact_orders: DataFrame,
    current_orders: DataFrame,
    fact_items: DataFrame,
    products: DataFrame,
    staged_products: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Facts known when an order is placed, one row per order fact.

    Purchase time, the promised delivery window, item count, prices and
    freight, the main (most expensive) item's category, the number of
    categories, summed weight and volume, and the customer's and main
    seller's states.
    """
    sizes = staged_products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.max("product_weight_g").cast("double").alias("_weight"),
        F.max(
            F.col("product_length_cm").cast("double")
            * F.col("product_height_cm").cast("double")
            * F.col("product_width_cm").cast("double")
        ).alias("_volume"),
    )
    items = (
        fact_items.join(products.select("product_id", "product_category_name"), "product_id", "left")
        .join(sizes, "product_id", "left")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    )
    main = F.min(F.struct((-F.col("price")).alias("p"), "product_category_name", "seller_state"))
    per_order = items.groupBy("order_id").agg(
        F.max("price").cast("double").alias("max_price"),
        F.countDistinct("product_category_name").alias("categories"),
        F.sum("_weight").alias("weight_g"),
        F.sum("_volume").alias("volume_cm3"),
        main.alias("_main"),
    )
    promised = current_orders.select("order_id", "order_estimated_delivery_date")
    ts = F.col("order_purchase_timestamp")
    return (
        fact_orders.join(per_order, "order_id", "left")
        .join(promised, "order_id", "left")
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .select(
            "*",
            F.month(ts).alias("purchase_month"),
            F.weekday(ts).alias("purchase_weekday"),
            F.hour(ts).alias("purchase_hour"),
            F.datediff("order_estimated_delivery_date", ts.cast("date")).alias("promised_days"),
            F.coalesce(F.col("_main.product_category_name"), F.lit("unknown")).alias("main_category"),
            F.coalesce(F.col("_main.seller_state"), F.lit("unknown")).alias("seller_state"),
            F.coalesce(F.col("customer_state"), F.lit("unknown")).alias("buyer_state"),
        )
        .withColumn("same_state", (F.col("seller_state") == F.col("buyer_state")).cast("double"))
    )


PURCHASE_NUMERIC = [
    "purchase_month",
    "purchase_weekday",
    "purchase_hour",
    "promised_days",
    "total_items",
    "total_order_value",
    "total_freight",
    "max_price",
    "categories",
    "weight_g",
    "volume_cm3",
    "same_state",
]
PURCHASE_CATEGORICAL = ["main_category", "seller_state", "buyer_state"]


def _prepared(features: DataFrame, numeric: list[str], extra: list[Column]) -> DataFrame:
    return features.select(
        "order_id", *[_num(c).alias(c) for c in numeric], *PURCHASE_CATEGORICAL, *extra
    )


def late_delivery_model(features: DataFrame) -> DataFrame:
    """Chance that a delivered order arrives late, from facts known at purchase.

    Trains on delivered orders outside the held-out ids and scores the
    held-out delivered orders.
    """
    delivered = features.where(F.col("delivery_delay").isNotNull())
    data = _prepared(delivered, PURCHASE_NUMERIC, [(F.col("delivery_delay") > 0).cast("double").alias("label")])
    # Every stage of the fit reads the features again, so they are computed once.
    data = saved(data, "late-delivery-features")
    return fit_and_score(
        data.where(~held_out("order_id")),
        data.where(held_out("order_id")),
        PURCHASE_NUMERIC,
        PURCHASE_CATEGORICAL,
        "label",
        "order_id",
        "late_probability",
    )


# The order fact's own columns (without the review score) and its products and categories.
REVIEW_NUMERIC = [
    "purchase_month",
    "purchase_weekday",
    "purchase_hour",
    "total_items",
    "total_order_value",
    "total_freight",
    "categories",
    "weight_g",
    "volume_cm3",
    "delivery_days",
    "delivery_delay",
    "delivered",
    "late_days",
]
REVIEW_CATEGORICAL = ["main_category", "order_status"]


def low_review_model(features: DataFrame) -> DataFrame:
    """Chance that an order's review is low (2 or less), from delivery outcome and contents.

    Uses only the order fact's columns (without its review score) and the
    items' products and categories; no review text, no places. Trains on
    reviewed orders outside the held-out ids.
    """
    reviewed = features.where(F.col("avg_review_score").isNotNull()).select(
        "*",
        F.col("delivery_days").isNotNull().cast("double").alias("delivered"),
        F.greatest(F.col("delivery_delay"), F.lit(0)).alias("late_days"),
    )
    data = reviewed.select(
        "order_id",
        *[_num(c).alias(c) for c in REVIEW_NUMERIC],
        "main_category",
        F.coalesce("order_status", F.lit("unknown")).alias("order_status"),
        (F.col("avg_review_score") <= 2).cast("double").alias("label"),
    )
    data = saved(data, "low-review-features")
    return fit_and_score(
        data.where(~held_out("order_id")),
        data.where(held_out("order_id")),
        REVIEW_NUMERIC,
        REVIEW_CATEGORICAL,
        "label",
        "order_id",
        "low_probability",
    )


def customer_history(
    fact_orders: DataFrame, customers: DataFrame, reviews: DataFrame, cutoff: Column, horizon_days: int
) -> DataFrame:
    """Per customer: history before ``cutoff`` and whether they bought within ``horizon_days`` after it.

    Reviews and deliveries of earlier orders count only if they happened by
    the cutoff as well.
    """
    known = reviews.where(F.col("review_creation_date").cast("date") <= cutoff)
    known = known.groupBy("order_id").agg(F.avg("review_score").alias("known_review"))
    day = F.col("order_purchase_timestamp").cast("date")
    with_state = fact_orders.where(F.col("customer_unique_id").isNotNull() & day.isNotNull()).join(
        customers.select("customer_id", "customer_state"), "customer_id", "left"
    ).join(known, "order_id", "left")
    before = day <= cutoff
    # delivery_days counts from the purchase day.
    delivered = before & (F.date_add(day, F.ceil("delivery_days").cast("int")) <= cutoff)
    after = (day > cutoff) & (day <= F.date_add(cutoff, horizon_days))
    per = with_state.groupBy("customer_unique_id").agg(
        F.count_if(before).alias("orders"),
        F.sum(F.when(before, F.col("total_order_value"))).cast("double").alias("spend"),
        F.max(F.when(before, day)).alias("_last"),
        F.min(F.when(before, day)).alias("_first"),
        F.avg(F.when(before, F.col("known_review"))).alias("avg_review"),
        F.avg(F.when(delivered, F.col("delivery_delay"))).alias("avg_delay"),
        F.avg(F.when(before, F.col("total_items"))).alias("avg_items"),
        F.max(F.when(before, F.col("customer_state"))).alias("state"),
        F.max(after.cast("int")).cast("double").alias("label"),
    )
    return per.where(F.col("orders") > 0).select(
        "customer_unique_id",
        "orders",
        "spend",
        "avg_review",
        "avg_delay",
        "avg_items",
        F.datediff(cutoff, F.col("_last")).alias("recency_days"),
        F.datediff(cutoff, F.col("_first")).alias("tenure_days"),
        F.coalesce("state", F.lit("unknown")).alias("state"),
        "label",
    )


HISTORY_NUMERIC = ["orders", "spend", "avg_review", "avg_delay", "avg_items", "recency_days", "tenure_days"]


def repeat_purchase_model(
    fact_orders: DataFrame, customers: DataFrame, reviews: DataFrame, cutoff: dt.date | None = None, horizon_days: int = 180
) -> DataFrame:
    """Which customers buy again within ``horizon_days`` after ``cutoff``, from their history before it.

    ``cutoff`` defaults to ``horizon_days`` before the latest purchase date so
    the whole horizon is observed. Customers whose id ends in 0, 1 or 2 are
    held out; the result scores them and carries what actually happened.
    """
    if cutoff is None:
        latest = scalar(fact_orders, F.max(F.col("order_purchase_timestamp").cast("date")))
        cut = F.date_sub(latest, horizon_days)
    else:
        cut = F.lit(cutoff).cast("date")
    hist = customer_history(fact_orders, customers, reviews, cut, horizon_days)
    data = hist.select("customer_unique_id", *[_num(c).alias(c) for c in HISTORY_NUMERIC], "state", "label")
    data = saved(data, "repeat-purchase-features")
    scored = fit_and_score(
        data.where(~held_out("customer_unique_id")),
        data.where(held_out("customer_unique_id")),
        HISTORY_NUMERIC,
        ["state"],
        "label",
        "customer_unique_id",
        "repeat_probability",
    )
    actual = data.select("customer_unique_id", (F.col("label") > 0).alias("bought_again"))
    return scored.join(actual, "customer_unique_id")
