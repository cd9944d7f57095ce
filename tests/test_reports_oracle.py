"""Business reports agree with their DuckDB statements over the same raw tables."""

from __future__ import annotations

import pytest

from mercato.plans import reports as r
from tests.oracle import check

CASES = [
    ("sales_cube", r.sales_cube, r.SALES_CUBE_SQL),
    ("customer_state_migration", r.customer_state_migration, r.CUSTOMER_STATE_MIGRATION_SQL),
    ("category_delivery_performance", r.category_delivery_performance, r.CATEGORY_DELIVERY_PERFORMANCE_SQL),
    ("monthly_sales", r.monthly_sales, r.MONTHLY_SALES_SQL),
    ("monthly_growth", r.monthly_growth, r.MONTHLY_GROWTH_SQL),
    ("order_volume_by_period", r.order_volume_by_period, r.ORDER_VOLUME_BY_MONTH_SQL),
    ("average_ticket", r.average_ticket, r.AVERAGE_TICKET_SQL),
    ("purchase_timing", r.purchase_timing, r.PURCHASE_TIMING_SQL),
    ("order_status_funnel", r.order_status_funnel, r.ORDER_STATUS_FUNNEL_SQL),
    ("category_monthly_revenue", r.category_monthly_revenue, r.CATEGORY_MONTHLY_REVENUE_SQL),
    ("avg_delivery_time", r.avg_delivery_time, r.AVG_DELIVERY_TIME_SQL),
    ("late_delivery_rate", r.late_delivery_rate, r.LATE_DELIVERY_RATE_SQL),
    ("delivery_time_by_state", r.delivery_time_by_state, r.DELIVERY_TIME_BY_STATE_SQL),
    ("review_vs_delivery", r.review_vs_delivery, r.REVIEW_VS_DELIVERY_SQL),
    ("delivery_segments", r.delivery_segments, r.DELIVERY_SEGMENTS_SQL),
    ("overdue_orders", r.overdue_orders, r.OVERDUE_ORDERS_SQL),
    ("top_customers", r.top_customers, r.TOP_CUSTOMERS_SQL),
    ("customer_lifetime_value", r.customer_lifetime_value, r.CUSTOMER_LIFETIME_VALUE_SQL),
    ("retention_cohorts", r.retention_cohorts, r.RETENTION_COHORTS_SQL),
    ("rfm_segments", r.rfm_segments, r.RFM_SEGMENTS_SQL),
    ("customer_churn", r.customer_churn, r.CUSTOMER_CHURN_SQL),
    ("repeat_rate", r.repeat_rate, r.REPEAT_RATE_SQL),
    ("sales_by_state", r.sales_by_state, r.SALES_BY_STATE_SQL),
    ("avg_spend_by_region", r.avg_spend_by_region, r.AVG_SPEND_BY_REGION_SQL),
    ("customers_by_location", r.customers_by_location, r.CUSTOMERS_BY_LOCATION_SQL),
    ("customer_concentration", r.customer_concentration, r.CUSTOMER_CONCENTRATION_SQL),
    ("state_scorecard", r.state_scorecard, r.STATE_SCORECARD_SQL),
    ("top_categories_by_revenue", r.top_categories_by_revenue, r.TOP_CATEGORIES_BY_REVENUE_SQL),
    ("top_categories_by_units", r.top_categories_by_units, r.TOP_CATEGORIES_BY_UNITS_SQL),
    ("avg_ticket_by_product", r.avg_ticket_by_product, r.AVG_TICKET_BY_PRODUCT_SQL),
    ("top_products", r.top_products, r.TOP_PRODUCTS_SQL),
    ("item_ticket_distribution", r.item_ticket_distribution, r.ITEM_TICKET_DISTRIBUTION_SQL),
    ("pareto_contribution", r.pareto_contribution, r.PARETO_CONTRIBUTION_SQL),
    ("top_sellers", r.top_sellers, r.TOP_SELLERS_SQL),
    ("worst_delivery_sellers", r.worst_delivery_sellers, r.WORST_DELIVERY_SELLERS_SQL),
    ("seller_scorecard", r.seller_scorecard, r.SELLER_SCORECARD_SQL),
    ("seller_distribution", r.seller_distribution, r.SELLER_DISTRIBUTION_SQL),
    ("seller_customer_state_flows", r.seller_customer_state_flows, r.SELLER_CUSTOMER_STATE_FLOWS_SQL),
    ("seller_customer_distance", r.seller_customer_distance, r.SELLER_CUSTOMER_DISTANCE_SQL),
    ("payment_type_mix", r.payment_type_mix, r.PAYMENT_TYPE_MIX_SQL),
    ("payment_reconciliation", r.payment_reconciliation, r.PAYMENT_RECONCILIATION_SQL),
    ("market_basket_pairs", r.market_basket_pairs, r.MARKET_BASKET_PAIRS_SQL),
]


@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, scale, name, report, sql):
    root = request.getfixturevalue(scale)
    assert check(report(spark, root), root, sql, rel=1e-6) == []


PARAMETER_CASES = [
    ("sales_cube", r.sales_cube, r.SALES_CUBE_SQL),
    ("customer_state_migration", r.customer_state_migration, r.CUSTOMER_STATE_MIGRATION_SQL),
    ("category_delivery_performance", r.category_delivery_performance, r.CATEGORY_DELIVERY_PERFORMANCE_SQL),
    ("volume_by_day", lambda s, d: r.order_volume_by_period(s, d, "day"), r.ORDER_VOLUME_BY_DAY_SQL),
    ("volume_by_year", lambda s, d: r.order_volume_by_period(s, d, "year"), r.ORDER_VOLUME_BY_YEAR_SQL),
    ("pareto_by_category", lambda s, d: r.pareto_contribution(s, d, "category"), r.CATEGORY_PARETO_SQL),
]


@pytest.mark.parametrize("name,report,sql", PARAMETER_CASES, ids=[c[0] for c in PARAMETER_CASES])
def test_report_parameters_match_sql(spark, odd_dir, name, report, sql):
    assert check(report(spark, odd_dir), odd_dir, sql, rel=1e-6) == []
