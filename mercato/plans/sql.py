"""Collects the DuckDB statements that say, independently of Spark, what a query returns.

Each statement lives beside its query as a ``*_SQL`` constant and reads the
raw tables as views named after their storage names (``mkt_orders``, ...).
"""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query that has one."""
    from mercato.plans import jobs as j
    from mercato.plans import quality as q
    from mercato.plans import reports as r
    from mercato.plans import tables as t

    return {
        "stage_customers": t.STAGED_CUSTOMERS_SQL,
        "stage_sellers": t.STAGED_SELLERS_SQL,
        "stage_geolocation": t.STAGED_GEOLOCATION_SQL,
        "stage_order_items": t.STAGED_ORDER_ITEMS_SQL,
        "stage_order_payments": t.STAGED_ORDER_PAYMENTS_SQL,
        "stage_order_reviews": t.STAGED_ORDER_REVIEWS_SQL,
        "stage_orders": t.STAGED_ORDERS_SQL,
        "stage_products": t.STAGED_PRODUCTS_SQL,
        "stage_category_translation": t.STAGED_CATEGORY_TRANSLATION_SQL,
        "dim_customer": t.CUSTOMER_DIMENSION_SQL,
        "dim_product": t.PRODUCT_DIMENSION_SQL,
        "dim_seller": t.SELLER_DIMENSION_SQL,
        "dim_location": t.LOCATION_DIMENSION_SQL,
        "link_customer_location": t.LINKED_CUSTOMERS_SQL,
        "link_seller_location": t.LINKED_SELLERS_SQL,
        "fact_order_items": t.ITEM_FACT_SQL,
        "fact_orders": t.ORDER_FACT_SQL,
        "monthly_sales": r.MONTHLY_SALES_SQL,
        "monthly_growth": r.MONTHLY_GROWTH_SQL,
        "order_volume_by_period": r.ORDER_VOLUME_BY_MONTH_SQL,
        "average_ticket": r.AVERAGE_TICKET_SQL,
        "purchase_timing": r.PURCHASE_TIMING_SQL,
        "order_status_funnel": r.ORDER_STATUS_FUNNEL_SQL,
        "category_monthly_revenue": r.CATEGORY_MONTHLY_REVENUE_SQL,
        "avg_delivery_time": r.AVG_DELIVERY_TIME_SQL,
        "late_delivery_rate": r.LATE_DELIVERY_RATE_SQL,
        "delivery_time_by_state": r.DELIVERY_TIME_BY_STATE_SQL,
        "review_vs_delivery": r.REVIEW_VS_DELIVERY_SQL,
        "delivery_segments": r.DELIVERY_SEGMENTS_SQL,
        "overdue_orders": r.OVERDUE_ORDERS_SQL,
        "top_customers": r.TOP_CUSTOMERS_SQL,
        "customer_lifetime_value": r.CUSTOMER_LIFETIME_VALUE_SQL,
        "retention_cohorts": r.RETENTION_COHORTS_SQL,
        "rfm_segments": r.RFM_SEGMENTS_SQL,
        "customer_churn": r.CUSTOMER_CHURN_SQL,
        "repeat_rate": r.REPEAT_RATE_SQL,
        "sales_by_state": r.SALES_BY_STATE_SQL,
        "avg_spend_by_region": r.AVG_SPEND_BY_REGION_SQL,
        "customers_by_location": r.CUSTOMERS_BY_LOCATION_SQL,
        "customer_concentration": r.CUSTOMER_CONCENTRATION_SQL,
        "state_scorecard": r.STATE_SCORECARD_SQL,
        "top_categories_by_revenue": r.TOP_CATEGORIES_BY_REVENUE_SQL,
        "top_categories_by_units": r.TOP_CATEGORIES_BY_UNITS_SQL,
        "avg_ticket_by_product": r.AVG_TICKET_BY_PRODUCT_SQL,
        "top_products": r.TOP_PRODUCTS_SQL,
        "item_ticket_distribution": r.ITEM_TICKET_DISTRIBUTION_SQL,
        "pareto_contribution": r.PARETO_CONTRIBUTION_SQL,
        "top_sellers": r.TOP_SELLERS_SQL,
        "worst_delivery_sellers": r.WORST_DELIVERY_SELLERS_SQL,
        "seller_scorecard": r.SELLER_SCORECARD_SQL,
        "seller_distribution": r.SELLER_DISTRIBUTION_SQL,
        "seller_customer_state_flows": r.SELLER_CUSTOMER_STATE_FLOWS_SQL,
        "seller_customer_distance": r.SELLER_CUSTOMER_DISTANCE_SQL,
        "nearest_seller_savings": r.NEAREST_SELLER_SAVINGS_SQL,
        "seller_response_times": r.SELLER_RESPONSE_TIMES_SQL,
        "payment_type_mix": r.PAYMENT_TYPE_MIX_SQL,
        "payment_reconciliation": r.PAYMENT_RECONCILIATION_SQL,
        "market_basket_pairs": r.MARKET_BASKET_PAIRS_SQL,
        "sales_cube": r.SALES_CUBE_SQL,
        "customer_state_migration": r.CUSTOMER_STATE_MIGRATION_SQL,
        "category_delivery_performance": r.CATEGORY_DELIVERY_PERFORMANCE_SQL,
        "clean_city_audit": q.CLEAN_CITY_AUDIT_SQL,
        "type_conversion_audit": q.TYPE_CONVERSION_AUDIT_SQL,
        "validate_layers": q.VALIDATE_LAYERS_SQL,
        "duplicate_key_report": q.DUPLICATE_KEY_REPORT_SQL,
        "orphan_reference_report": q.ORPHAN_REFERENCE_REPORT_SQL,
        "missing_category_translations": q.MISSING_CATEGORY_TRANSLATIONS_SQL,
        "layer_reconciliation": q.LAYER_RECONCILIATION_SQL,
        "build_staging_layer": j.STAGING_COUNTS_SQL,
        "build_warehouse": j.WAREHOUSE_COUNTS_SQL,
        "incremental_warehouse_refresh": j.WAREHOUSE_COUNTS_SQL,
    }
