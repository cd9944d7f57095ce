"""Publish the business reports as tables computed from one stored warehouse."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from mercato.plans import jobs, reports
from mercato.plans.layers import StoredWarehouse
from mercato.plans.storage import stable_dir

PUBLISHED = (
    reports.monthly_sales,
    reports.order_volume_by_period,
    reports.average_ticket,
    reports.monthly_growth,
    reports.avg_delivery_time,
    reports.late_delivery_rate,
    reports.delivery_time_by_state,
    reports.top_customers,
    reports.customer_lifetime_value,
    reports.retention_cohorts,
    reports.rfm_segments,
    reports.customer_churn,
    reports.repeat_rate,
    reports.top_categories_by_revenue,
    reports.top_categories_by_units,
    reports.avg_ticket_by_product,
    reports.market_basket_pairs,
    reports.pareto_contribution,
    reports.top_sellers,
    reports.worst_delivery_sellers,
    reports.review_vs_delivery,
    reports.delivery_segments,
    reports.sales_by_state,
    reports.customers_by_location,
)


def publish_business_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the warehouse once, write every report from its stored tables, and return each one's row count.

    The warehouse goes to ``warehouse`` and the reports to ``reports/<name>``
    below ``out_dir``; a rerun replaces them.
    """
    out = out_dir or stable_dir(spark, "published", root)
    jobs.build_warehouse(spark, root, f"{out}/warehouse")
    stored = StoredWarehouse(spark, f"{out}/warehouse")
    # Most reports count by person or by order, so the stored facts are dealt out that way once for all of them.
    kept = {"fact_orders": "customer_unique_id", "fact_order_items": "order_id"}
    kept = {name: getattr(stored, name).repartition(key).persist(StorageLevel.MEMORY_AND_DISK) for name, key in kept.items()}
    vars(stored).update(kept)
    try:
        counts = [(r.__name__, int(jobs.write_table(r(spark, stored), f"{out}/reports/{r.__name__}")["rows"])) for r in PUBLISHED]
    finally:
        for table in kept.values():
            table.unpersist()
    return spark.createDataFrame(counts, "report_name string, rows bigint")
