"""Physical plans stay in the JVM, never pair every row, and read only the columns they use."""

from __future__ import annotations

import contextlib
import io

import pytest

from mercato.operators.sellers import seller_orders
from mercato.plans import quality, reports
from mercato.plans.layers import Layers


def order_fact(spark, root):
    return Layers(spark, root).fact_orders


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


REPORTS = [
    reports.monthly_sales,
    reports.rfm_segments,
    reports.pareto_contribution,
    reports.customers_by_location,
    reports.market_basket_pairs,
    reports.seller_customer_distance,
    reports.nearest_seller_savings,
    reports.seller_response_times,
    reports.category_demand_forecast,
    quality.orphan_reference_report,
    quality.duplicate_key_report,
    order_fact,
]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_and_no_cartesian(spark, small_dir, report):
    plan = _plan(report(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_unused_sides_are_not_read(spark, small_dir):
    # Monthly sales needs no review score and no person: both one-row-per-key
    # left joins of the order fact drop out. Orders and items are read once each.
    plan = _plan(reports.monthly_sales(spark, small_dir))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert len(schemas) == 2
    assert not any("review" in s or "customer_unique_id" in s for s in schemas)


def test_late_filter_reaches_nothing_it_should_not(spark, small_dir):
    plan = _plan(reports.overdue_orders(spark, small_dir))
    assert "review_comment_message" not in plan


def test_order_fact_shuffles(spark, small_dir):
    # With broadcasts off, the order fact reads each of its four tables once and
    # shuffles: orders once, items and reviews twice (combine copies, then
    # co-partition by order), customers once, and the fact once for the customer join.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    old_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = _plan(order_fact(spark, small_dir)).split("\n\n")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", old_aqe)
    assert plan.count("Scan parquet") == 4
    assert plan.count("Exchange") == 7


def test_items_move_once_to_meet_their_orders(spark):
    items = spark.createDataFrame([("s1", "o1"), ("s1", "o1"), ("s2", "o1")], "seller_id string, order_id string")
    orders = spark.createDataFrame([("o1", 3, -1, 4.0)], "order_id string, delivery_days int, delivery_delay int, avg_review_score double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = seller_orders(items, orders)
        assert _plan(pairs).count("Arguments: hashpartitioning(") == 2
        assert sorted(r.seller_id for r in pairs.collect()) == ["s1", "s2"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_deciding_column_is_packed_once(spark, small_dir):
    plan = Layers(spark, small_dir).dim_customer._jdf.queryExecution().analyzed().toString()
    packed = plan[plan.index("min(named_struct(") :].split("\n")[0]
    assert packed.count("customer_city#") == 1
