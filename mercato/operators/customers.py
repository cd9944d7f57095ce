"""Customer reports: value, loyalty, retention, churn, RFM and geography.

A customer is a person, ``customer_unique_id``; order facts without one are
left out of per-customer reports. One person may hold a large share of all
orders, so every per-customer step is an aggregation (combined per task
before the shuffle), never a window over a customer's orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.common import money_sum, pct, ratio, running_total, scalar, top_k
from mercato.operators.delivery import with_customer_state


def _people(fact_orders: DataFrame) -> DataFrame:
    return fact_orders.where(F.col("customer_unique_id").isNotNull())


def top_customers(fact_orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers who spent most (ties by id)."""
    spent = _people(fact_orders).groupBy("customer_unique_id").agg(
        money_sum("total_order_value").alias("total_spent"), F.count(F.lit(1)).alias("orders")
    )
    order = [F.col("total_spent").desc_nulls_last(), F.col("customer_unique_id").asc()]
    return top_k(spent, order, n).select("rank", "customer_unique_id", "total_spent", "orders")


def customer_lifetime_value(fact_orders: DataFrame) -> DataFrame:
    """Per customer: orders, spend to date, mean ticket, first and last purchase."""
    agg = _people(fact_orders).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("total_order_value").alias("total_spent"),
        F.count("total_order_value").alias("_valued"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    return agg.select(
        "customer_unique_id",
        "orders",
        "total_spent",
        ratio("total_spent", "_valued").alias("avg_ticket"),
        "first_purchase",
        "last_purchase",
    )


def retention_cohorts(fact_orders: DataFrame) -> DataFrame:
    """Active customers by month of first purchase and whole months since.

    Each task first reduces a customer's orders to the set of their months, so
    a heavy buyer adds at most one short list to what moves.
    """
    ts = F.col("order_purchase_timestamp")
    months = F.collect_set(F.trunc(ts.cast("date"), "month"))
    active = _people(fact_orders).where(ts.isNotNull()).groupBy("customer_unique_id").agg(months.alias("months"))
    active = active.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        pct("active_customers", "cohort_size").alias("retention_pct"),
    )


def _as_of(fact_orders: DataFrame, as_of):
    if as_of is None:
        return scalar(fact_orders, F.max(F.col("order_purchase_timestamp").cast("date")))
    return F.lit(as_of).cast("date")


def _worse_counts(values: DataFrame, measure: str, larger_is_worse: bool, small_domain: bool) -> DataFrame:
    """Per distinct value of ``measure``: how many customers are strictly worse.

    Customers are first counted per distinct value. A measure with a small
    domain (days since the last purchase, number of orders) keeps few
    distinct values, so one window over them is cheap; a measure with about
    one value per customer (money spent) uses the range-partitioned running
    total instead.
    """
    per_value = values.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    col = F.col(measure)
    order = [col.desc()] if larger_is_worse else [col.asc()]
    if small_domain:
        before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        worse = F.coalesce(F.sum("_n").over(before), F.lit(0))
        return per_value.select(measure, worse.alias(f"_{measure}_worse"))
    ranked = running_total(per_value, order, "_n", "_upto")
    return ranked.select(measure, (F.col("_upto") - F.col("_n")).alias(f"_{measure}_worse"))


SEGMENTS = ("Champions", "Loyal", "At Risk", "Recent", "Lost", "Regular")


def rfm_segments(fact_orders: DataFrame, as_of=None, bins: int = 5) -> DataFrame:
    """Recency, frequency and monetary values, scores from 1 to ``bins`` and a segment.

    A measure's rank is one plus the number of customers strictly worse on
    it, so ties share a score: ``score = 1 + floor(bins * (rank - 1) / N)``.
    Customers are counted per distinct value first; the counts of worse
    customers are running totals over those values (see ``_worse_counts``),
    never a window over all customers.
    """
    cutoff = _as_of(fact_orders, as_of)
    per = _people(fact_orders).groupBy("customer_unique_id").agg(
        F.max(F.col("order_purchase_timestamp").cast("date")).alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("total_order_value"), F.lit(0)).cast("decimal(18,2)").alias("monetary"),
    )
    per = per.where(F.col("_last").isNotNull()).select(
        "customer_unique_id",
        F.datediff(cutoff, F.col("_last")).alias("recency_days"),
        "frequency",
        "monetary",
    )
    total = scalar(per, F.count(F.lit(1)))
    out = per
    for measure, larger_is_worse, small in (
        ("recency_days", True, True),
        ("frequency", False, True),
        ("monetary", False, False),
    ):
        out = out.join(_worse_counts(per, measure, larger_is_worse, small), measure)

    def score(measure: str):
        rank = F.col(f"_{measure}_worse") + 1
        return (F.floor(F.lit(bins) * (rank - 1) / total) + 1).cast("int")

    out = out.select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        score("recency_days").alias("r_score"),
        score("frequency").alias("f_score"),
        score("monetary").alias("m_score"),
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((f >= 4) & (r >= 3), "Loyal")
        .when(f >= 4, "At Risk")
        .when(r >= 4, "Recent")
        .when(r <= 2, "Lost")
        .otherwise("Regular")
    )
    return out.withColumn("segment", segment)


def customer_churn(fact_orders: DataFrame, as_of=None, days: int = 180) -> DataFrame:
    """Customers and share by status: churned when idle more than ``days`` at ``as_of``."""
    cutoff = _as_of(fact_orders, as_of)
    last = (
        _people(fact_orders)
        .groupBy("customer_unique_id")
        .agg(F.max(F.col("order_purchase_timestamp").cast("date")).alias("_last"))
        .where(F.col("_last").isNotNull())
    )
    status = F.when(F.datediff(cutoff, F.col("_last")) > days, "churned").otherwise("active")
    counts = last.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("customers"))
    return counts.select(
        "status", "customers", pct("customers", F.sum("customers").over(Window.partitionBy())).alias("share_pct")
    )


def repeat_rate(fact_orders: DataFrame) -> DataFrame:
    """Share of customers with more than one order."""
    per = _people(fact_orders).groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("_n"))
    agg = per.agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_n") > 1).alias("repeat_customers")
    )
    return agg.select("customers", "repeat_customers", pct("repeat_customers", "customers").alias("repeat_pct"))


def sales_by_state(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and orders per customer state (NULL for orders without a customer row)."""
    return (
        with_customer_state(fact_orders, customers)
        .groupBy("customer_state")
        .agg(money_sum("total_order_value").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )


REGION_LEVELS = {"state": ("customer_state",), "city": ("customer_state", "customer_city")}


def avg_spend_by_region(fact_orders: DataFrame, customers: DataFrame, by: str = "state") -> DataFrame:
    """Mean spend per order and per customer in each customer state (or state and city)."""
    levels = REGION_LEVELS[by]
    places = customers.select("customer_id", *levels)
    agg = (
        fact_orders.join(places, "customer_id", "left")
        .groupBy(*levels)
        .agg(
            F.count("total_order_value").alias("orders"),
            F.countDistinct("customer_unique_id").alias("customers"),
            money_sum("total_order_value").alias("revenue"),
        )
    )
    return agg.select(
        *levels,
        "orders",
        "customers",
        "revenue",
        ratio("revenue", "orders").alias("avg_per_order"),
        ratio("revenue", "customers").alias("avg_per_customer"),
    )


def customers_by_location(fact_orders: DataFrame, linked_customers: DataFrame) -> DataFrame:
    """Customers, orders and spend per linked location state and city."""
    places = linked_customers.select("customer_id", "location_state", "location_city")
    return (
        fact_orders.join(places, "customer_id", "left")
        .groupBy("location_state", "location_city")
        .agg(
            F.countDistinct("customer_unique_id").alias("customers"),
            F.count(F.lit(1)).alias("orders"),
            money_sum("total_order_value").alias("spend"),
        )
    )


def customer_concentration(customers: DataFrame) -> DataFrame:
    """Number and share of distinct people per customer state."""
    total = scalar(customers, F.countDistinct("customer_unique_id"))
    return (
        customers.groupBy("customer_state")
        .agg(F.countDistinct("customer_unique_id").alias("customers"))
        .select("customer_state", "customers", pct("customers", total).alias("share_pct"))
    )


def approx_monthly_active_customers(fact_orders: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Orders and an approximate count of distinct buyers per purchase month.

    HyperLogLog++ sketches of relative standard deviation ``rsd`` merge across
    tasks in fixed memory, however many buyers a month has.
    """
    ts = F.col("order_purchase_timestamp")
    return (
        _people(fact_orders)
        .where(ts.isNotNull())
        .groupBy(F.trunc(ts.cast("date"), "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_unique_id", rsd).alias("approx_customers"),
        )
    )


def state_scorecard(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: sales, delivery time, punctuality and review score."""
    is_delivered = F.col("delivery_delay").isNotNull() & F.col("delivery_days").isNotNull()
    agg = (
        with_customer_state(fact_orders, customers)
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money_sum("total_order_value").alias("revenue"),
            F.count_if(is_delivered).alias("delivered_orders"),
            F.avg(F.when(is_delivered, F.col("delivery_days").cast("double"))).alias("avg_delivery_days"),
            F.count_if(is_delivered & (F.col("delivery_delay") > 0)).alias("_late"),
            F.avg("avg_review_score").alias("avg_review_score"),
        )
    )
    return agg.select(
        "customer_state",
        "orders",
        "revenue",
        "delivered_orders",
        "avg_delivery_days",
        pct("_late", "delivered_orders").alias("late_pct"),
        "avg_review_score",
    )


def customer_state_migration(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People whose orders ship to more than one state: each state, its orders and when they bought there."""
    states = customers.where(F.col("customer_state").isNotNull()).select("customer_id", "customer_state")
    per_state = (
        fact_orders.where(F.col("customer_unique_id").isNotNull())
        .join(states, "customer_id")
        .groupBy("customer_unique_id", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
    )
    moved = per_state.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("states")).where("states > 1")
    return per_state.join(moved, "customer_unique_id", "left_semi")
