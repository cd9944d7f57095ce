"""Approximate reports stay inside their promised error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from mercato.plans import reports
from mercato.plans.layers import Layers


def test_monthly_active_customers_within_two_percent(spark, small_dir):
    facts = Layers(spark, small_dir).fact_orders
    ts = F.col("order_purchase_timestamp")
    exact = {
        r["m"]: r["n"]
        for r in facts.where(ts.isNotNull() & F.col("customer_unique_id").isNotNull())
        .groupBy(F.trunc(ts.cast("date"), "month").alias("m"))
        .agg(F.countDistinct("customer_unique_id").alias("n"))
        .collect()
    }
    got = {r["month_start"]: r["approx_customers"] for r in reports.approx_monthly_active_customers(spark, small_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.02 * exact[m] for m in exact)
