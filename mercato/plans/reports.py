"""Business reports over the warehouse built from a landing folder.

Each function takes a session, the folder holding the raw tables and the
report's parameters, and returns the report as a lazy DataFrame. A
``StoredWarehouse`` in place of the folder makes the report read its tables.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import audience as au
from mercato.operators import baskets as bk
from mercato.operators import customers as cu
from mercato.operators import delivery as de
from mercato.operators import forecast as fc
from mercato.operators import nearest as ne
from mercato.operators import payments as pay
from mercato.operators import products as pr
from mercato.operators import reviews as rv
from mercato.operators import sales as sa
from mercato.operators import sellers as se
from mercato.operators import warehouse as dw
from mercato.plans.layers import Layers, StoredWarehouse, tables_of
from mercato.plans.storage import saved
from mercato.plans.warehouse_sql import WAREHOUSE_SQL

Source = str | StoredWarehouse


# sales
def monthly_sales(spark: SparkSession, root: Source) -> DataFrame:
    """Revenue and orders per purchase month inside the warehouse calendar."""
    w = tables_of(spark, root)
    return sa.monthly_sales(w.fact_orders, w.dim_date)


def monthly_growth(spark: SparkSession, root: Source) -> DataFrame:
    """Month-over-month percent change in revenue."""
    w = tables_of(spark, root)
    return sa.monthly_growth(sa.monthly_sales(w.fact_orders, w.dim_date))


def order_volume_by_period(spark: SparkSession, root: Source, period: str = "month") -> DataFrame:
    """Orders per purchase day, month or year (``period_start`` is the period's first day)."""
    return sa.order_volume_by_period(tables_of(spark, root).fact_orders, period)


def average_ticket(spark: SparkSession, root: Source, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean order value (freight excluded) over orders with a value, overall or per ``by`` columns."""
    return sa.average_ticket(tables_of(spark, root).fact_orders, by)


def purchase_timing(spark: SparkSession, root: Source) -> DataFrame:
    """Orders and revenue by weekday (1 Monday to 7 Sunday) and hour of purchase."""
    return sa.purchase_timing(tables_of(spark, root).fact_orders)


def order_status_funnel(spark: SparkSession, root: Source) -> DataFrame:
    """Orders per purchase month and status, items or not, with each status's share of the month."""
    return sa.order_status_funnel(tables_of(spark, root).current_orders)


def category_monthly_revenue(spark: SparkSession, root: Source) -> DataFrame:
    """Item revenue and units per category and purchase month."""
    w = tables_of(spark, root)
    return sa.category_monthly_revenue(w.fact_order_items, w.dim_product)


def sales_cube(spark: SparkSession, root: Source) -> DataFrame:
    """Sales totals at every mix of purchase month, customer state and product category."""
    w = tables_of(spark, root)
    return sa.sales_cube(w.fact_order_items, w.dim_product, w.dim_customer)


# delivery
def category_delivery_performance(spark: SparkSession, root: Source) -> DataFrame:
    """Late share and mean delay per product category, beside the usual delay of its sellers."""
    w = tables_of(spark, root)
    return de.category_delivery_performance(w.fact_order_items, w.fact_orders, w.dim_product)


def late_delivery_causes(spark: SparkSession, root: str) -> DataFrame:
    """Late orders per customer state, told apart by whether the seller or the carrier was late."""
    w = Layers(spark, root)
    items = dw.unique_items(w.order_items, ("shipping_limit_date",))
    return de.late_delivery_causes(w.fact_orders, w.current_orders, items, w.dim_customer)


def review_word_scores(spark: SparkSession, root: str) -> DataFrame:
    """Which words customers write in good and in bad reviews."""
    return rv.review_word_scores(Layers(spark, root).order_reviews)


def customer_state_migration(spark: SparkSession, root: Source) -> DataFrame:
    """People whose orders ship to more than one state, with their orders in each."""
    w = tables_of(spark, root)
    return cu.customer_state_migration(w.fact_orders, w.dim_customer)


def avg_delivery_time(spark: SparkSession, root: Source) -> DataFrame:
    """Delivered orders and their mean days from purchase to delivery."""
    return de.avg_delivery_time(tables_of(spark, root).fact_orders)


def late_delivery_rate(spark: SparkSession, root: Source) -> DataFrame:
    """Share of delivered orders that arrived after the estimated date."""
    return de.late_delivery_rate(tables_of(spark, root).fact_orders)


def delivery_time_by_state(spark: SparkSession, root: Source) -> DataFrame:
    """Delivered orders and mean delivery days per customer state."""
    w = tables_of(spark, root)
    return de.delivery_time_by_state(w.fact_orders, w.dim_customer)


def approx_delivery_percentiles(spark: SparkSession, root: Source) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state."""
    w = tables_of(spark, root)
    return de.approx_delivery_percentiles(w.fact_orders, w.dim_customer)


def review_vs_delivery(spark: SparkSession, root: Source) -> DataFrame:
    """Mean review score for each number of days an order took to arrive."""
    return de.review_vs_delivery(tables_of(spark, root).fact_orders)


def delivery_segments(spark: SparkSession, root: Source, slight_days: int = 5) -> DataFrame:
    """Orders and mean review score for on-time, slightly and severely late deliveries."""
    return de.delivery_segments(tables_of(spark, root).fact_orders, slight_days)


def overdue_orders(spark: SparkSession, root: Source, as_of=None) -> DataFrame:
    """Open orders whose estimated delivery date has passed without delivery."""
    return de.overdue_orders(tables_of(spark, root).current_orders, as_of)


# customers
def top_customers(spark: SparkSession, root: Source, n: int = 10) -> DataFrame:
    """The ``n`` customers who spent most (ties by id)."""
    return cu.top_customers(tables_of(spark, root).fact_orders, n)


def customer_lifetime_value(spark: SparkSession, root: Source) -> DataFrame:
    """Per customer: orders, spend to date, mean ticket, first and last purchase."""
    return cu.customer_lifetime_value(tables_of(spark, root).fact_orders)


def retention_cohorts(spark: SparkSession, root: Source) -> DataFrame:
    """Active customers by month of first purchase and whole months since."""
    return cu.retention_cohorts(tables_of(spark, root).fact_orders)


def rfm_segments(spark: SparkSession, root: Source, as_of=None, bins: int = 5) -> DataFrame:
    """Recency, frequency and monetary values, scores from 1 to ``bins`` and a segment."""
    return cu.rfm_segments(tables_of(spark, root).fact_orders, as_of, bins)


def customer_churn(spark: SparkSession, root: Source, as_of=None, days: int = 180) -> DataFrame:
    """Customers and share by status: churned when idle more than ``days`` at ``as_of``."""
    return cu.customer_churn(tables_of(spark, root).fact_orders, as_of, days)


def repeat_rate(spark: SparkSession, root: Source) -> DataFrame:
    """Share of customers with more than one order."""
    return cu.repeat_rate(tables_of(spark, root).fact_orders)


def sales_by_state(spark: SparkSession, root: Source) -> DataFrame:
    """Revenue and orders per customer state (NULL for orders without a customer row)."""
    w = tables_of(spark, root)
    return cu.sales_by_state(w.fact_orders, w.dim_customer)


def avg_spend_by_region(spark: SparkSession, root: Source, by: str = "state") -> DataFrame:
    """Mean spend per order and per customer in each customer state (or state and city)."""
    w = tables_of(spark, root)
    return cu.avg_spend_by_region(w.fact_orders, w.dim_customer, by)


def customers_by_location(spark: SparkSession, root: Source) -> DataFrame:
    """Customers, orders and spend per linked location state and city."""
    w = tables_of(spark, root)
    return cu.customers_by_location(w.fact_orders, w.customer_locations)


def customer_concentration(spark: SparkSession, root: Source) -> DataFrame:
    """Number and share of distinct people per customer state."""
    return cu.customer_concentration(tables_of(spark, root).dim_customer)


def approx_monthly_active_customers(spark: SparkSession, root: Source) -> DataFrame:
    """Orders and an approximate count of distinct buyers per purchase month."""
    return cu.approx_monthly_active_customers(tables_of(spark, root).fact_orders)


def state_scorecard(spark: SparkSession, root: Source) -> DataFrame:
    """Per customer state: sales, delivery time, punctuality and review score."""
    w = tables_of(spark, root)
    return cu.state_scorecard(w.fact_orders, w.dim_customer)


# products
def top_categories_by_revenue(spark: SparkSession, root: Source, n: int = 10) -> DataFrame:
    """The ``n`` categories with the highest item revenue."""
    w = tables_of(spark, root)
    return pr.top_categories_by_revenue(w.fact_order_items, w.dim_product, n)


def top_categories_by_units(spark: SparkSession, root: Source, n: int = 10) -> DataFrame:
    """The ``n`` best-selling categories by units."""
    w = tables_of(spark, root)
    return pr.top_categories_by_units(w.fact_order_items, w.dim_product, n)


def avg_ticket_by_product(spark: SparkSession, root: Source) -> DataFrame:
    """Units, revenue and mean item price of every product sold."""
    return pr.avg_ticket_by_product(tables_of(spark, root).fact_order_items)


def top_products(spark: SparkSession, root: Source, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products by units, with their revenue."""
    return pr.top_products(tables_of(spark, root).fact_order_items, n)


def item_ticket_distribution(spark: SparkSession, root: Source, width=Decimal("50.00")) -> DataFrame:
    """Histogram of item totals (price plus freight) in buckets of ``width``."""
    return pr.item_ticket_distribution(tables_of(spark, root).fact_order_items, width)


def pareto_contribution(spark: SparkSession, root: Source, by: str = "product_id") -> DataFrame:
    """Each product's (or category's) revenue share and cumulative share, largest first."""
    w = tables_of(spark, root)
    return pr.pareto_contribution(w.fact_order_items, w.dim_product, by)


# sellers
def top_sellers(spark: SparkSession, root: Source, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest item revenue."""
    return se.top_sellers(tables_of(spark, root).fact_order_items, n)


def worst_delivery_sellers(spark: SparkSession, root: Source, n: int = 10, min_orders: int = 1) -> DataFrame:
    """Sellers whose delivered orders arrive latest against the estimate, each order once."""
    w = tables_of(spark, root)
    return se.worst_delivery_sellers(w.fact_order_items, w.fact_orders, n, min_orders)


def seller_scorecard(spark: SparkSession, root: Source) -> DataFrame:
    """One row per seller: revenue, volume, punctuality and review score."""
    w = tables_of(spark, root)
    return se.seller_scorecard(w.fact_order_items, w.fact_orders)


def seller_distribution(spark: SparkSession, root: Source) -> DataFrame:
    """Number and share of sellers per seller state and city."""
    return se.seller_distribution(tables_of(spark, root).dim_seller)


def seller_customer_state_flows(spark: SparkSession, root: Source) -> DataFrame:
    """Items, revenue and freight from each seller state to each customer state."""
    w = tables_of(spark, root)
    return se.seller_customer_state_flows(w.fact_order_items, w.dim_seller, w.dim_customer)


def seller_customer_distance(spark: SparkSession, root: Source) -> DataFrame:
    """Freight and delivery time by distance band between seller and buyer locations."""
    w = tables_of(spark, root)
    return se.seller_customer_distance(
        w.fact_order_items, w.fact_orders, w.seller_locations, w.customer_locations, w.dim_location
    )


def customers_in_any_period(spark: SparkSession, root: Source, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Orders and different customers of each period (by default all spans of whole months), from stored daily summaries."""
    daily = saved(au.daily_customers(tables_of(spark, root).fact_orders), "daily-customers")
    asked = au.month_spans(daily) if periods is None else spark.createDataFrame(periods, "first_day date, last_day date")
    return au.customers_in_periods(daily, asked)


def nearest_seller_savings(spark: SparkSession, root: Source) -> DataFrame:
    """How much shorter shipments would be from the nearest seller of the same product, per customer state."""
    w = tables_of(spark, root)
    return ne.nearest_seller_savings(w.fact_order_items, w.seller_locations, w.customer_locations, w.dim_location)


def category_demand_forecast(spark: SparkSession, root: Source, held_out: int = fc.HELD_OUT) -> DataFrame:
    """Units that each category sells in the latest months, forecast from the months before them."""
    w = tables_of(spark, root)
    return fc.category_demand_forecast(w.fact_order_items, w.dim_product, held_out)


def seller_response_times(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per seller and month, and the mean and median hours until they were answered."""
    w = tables_of(spark, root)
    return rv.seller_response_times(w.order_reviews, w.fact_order_items)


# payments
def payment_type_mix(spark: SparkSession, root: Source) -> DataFrame:
    """Rows, orders, value and mean installments per payment type."""
    return pay.payment_type_mix(tables_of(spark, root).order_payments)


def payment_reconciliation(spark: SparkSession, root: Source, tolerance=Decimal("0.01")) -> DataFrame:
    """Orders whose payments differ from item value plus freight by more than ``tolerance``."""
    w = tables_of(spark, root)
    return pay.payment_reconciliation(w.fact_orders, w.order_payments, tolerance)


# baskets
def market_basket_pairs(spark: SparkSession, root: Source, min_orders: int = 2) -> DataFrame:
    """Unordered pairs of different products held together by at least ``min_orders`` orders."""
    return bk.market_basket_pairs(tables_of(spark, root).fact_order_items, min_orders)


def frequent_itemsets(spark: SparkSession, root: Source, min_orders: int = 20) -> DataFrame:
    """Sets of two or more products contained in at least ``min_orders`` baskets."""
    return bk.frequent_itemsets(tables_of(spark, root).fact_order_items, min_orders)


def product_co_purchase_components(spark: SparkSession, root: Source) -> DataFrame:
    """Every product with the smallest product id of its co-purchase cluster and the cluster size."""
    return bk.product_co_purchase_components(tables_of(spark, root).fact_order_items)


# DuckDB statements of the reports over the raw tables, appended to the
# warehouse views of ``warehouse_sql`` (used to check the Spark reports).
def _pct(num: str, den: str) -> str:
    return f"100.0 * CAST({num} AS DOUBLE) / CAST(nullif({den}, 0) AS DOUBLE)"


def _ratio(num: str, den: str) -> str:
    return f"CAST({num} AS DOUBLE) / CAST(nullif({den}, 0) AS DOUBLE)"


_MONTHS = """, monthly AS (
  SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
         strftime(order_purchase_timestamp, '%B') AS month_name,
         CAST(sum(total_order_value) AS DECIMAL(18,2)) AS revenue, count(*) AS orders
  FROM fact_orders WHERE date_key BETWEEN 20160101 AND 20201231 GROUP BY ALL
)
"""
MONTHLY_SALES_SQL = WAREHOUSE_SQL + _MONTHS + "SELECT * FROM monthly"
MONTHLY_GROWTH_SQL = WAREHOUSE_SQL + _MONTHS + f"""
SELECT m.year, m.month, m.revenue, p.revenue AS previous_revenue, {_pct("m.revenue - p.revenue", "p.revenue")} AS growth_pct
FROM monthly m LEFT JOIN monthly p ON p.year * 12 + p.month = m.year * 12 + m.month - 1
"""
ORDER_VOLUME_BY_MONTH_SQL = WAREHOUSE_SQL + """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS period_start, count(*) AS orders
FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""
ORDER_VOLUME_BY_DAY_SQL = WAREHOUSE_SQL + """
SELECT CAST(order_purchase_timestamp AS DATE) AS period_start, count(*) AS orders
FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""
ORDER_VOLUME_BY_YEAR_SQL = WAREHOUSE_SQL + """
SELECT CAST(date_trunc('year', order_purchase_timestamp) AS DATE) AS period_start, count(*) AS orders
FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""
AVERAGE_TICKET_SQL = WAREHOUSE_SQL + f"""
SELECT count(total_order_value) AS orders, CAST(sum(total_order_value) AS DECIMAL(18,2)) AS revenue,
       {_ratio("sum(total_order_value)", "count(total_order_value)")} AS average_ticket
FROM fact_orders
"""
PURCHASE_TIMING_SQL = WAREHOUSE_SQL + """
SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday, CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour,
       count(*) AS orders, CAST(sum(total_order_value) AS DECIMAL(18,2)) AS revenue
FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
"""
ORDER_STATUS_FUNNEL_SQL = WAREHOUSE_SQL + f"""
, counts AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_start, order_status, count(*) AS orders
  FROM current_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT month_start, order_status, orders, {_pct("orders", "sum(orders) OVER (PARTITION BY month_start)")} AS share_pct
FROM counts
"""
CATEGORY_MONTHLY_REVENUE_SQL = WAREHOUSE_SQL + """
SELECT product_category_name, CAST(date_key // 10000 AS INTEGER) AS year, CAST((date_key // 100) % 100 AS INTEGER) AS month,
       CAST(coalesce(sum(price), 0) AS DECIMAL(18,2)) AS revenue, count(*) AS items
FROM item_categories WHERE date_key IS NOT NULL GROUP BY 1, 2, 3
"""
AVG_DELIVERY_TIME_SQL = WAREHOUSE_SQL + """
SELECT count(*) AS delivered_orders, avg(CAST(delivery_days AS DOUBLE)) AS avg_delivery_days FROM delivered
"""
LATE_DELIVERY_RATE_SQL = WAREHOUSE_SQL + f"""
SELECT count(*) AS delivered_orders, count(*) FILTER (WHERE delivery_delay > 0) AS late_orders,
       {_pct("count(*) FILTER (WHERE delivery_delay > 0)", "count(*)")} AS late_pct
FROM delivered
"""
DELIVERY_TIME_BY_STATE_SQL = WAREHOUSE_SQL + """
SELECT c.customer_state, count(*) AS delivered_orders, avg(CAST(d.delivery_days AS DOUBLE)) AS avg_delivery_days
FROM delivered d LEFT JOIN dim_customer c ON d.customer_id = c.customer_id GROUP BY 1
"""
REVIEW_VS_DELIVERY_SQL = WAREHOUSE_SQL + """
SELECT delivery_days, count(*) AS orders, count(avg_review_score) AS reviewed_orders, avg(avg_review_score) AS avg_review_score
FROM fact_orders WHERE delivery_days IS NOT NULL GROUP BY 1
"""
DELIVERY_SEGMENTS_SQL = WAREHOUSE_SQL + """
SELECT CASE WHEN delivery_delay <= 0 THEN 'On Time' WHEN delivery_delay <= 5 THEN 'Slight Delay' ELSE 'Severe Delay' END AS segment,
       count(*) AS orders, count(avg_review_score) AS reviewed_orders, avg(avg_review_score) AS avg_review_score
FROM fact_orders WHERE delivery_delay IS NOT NULL GROUP BY 1
"""
OVERDUE_ORDERS_SQL = WAREHOUSE_SQL + """
, cutoff AS (SELECT max(CAST(order_purchase_timestamp AS DATE)) AS as_of FROM current_orders)
SELECT order_id, order_status, order_estimated_delivery_date,
       CAST(datediff('day', order_estimated_delivery_date, as_of) AS INTEGER) AS days_overdue
FROM current_orders, cutoff
WHERE order_status NOT IN ('delivered', 'canceled', 'unavailable')
  AND order_delivered_customer_date IS NULL AND order_estimated_delivery_date < as_of
"""
_PEOPLE = ", people AS (SELECT * FROM fact_orders WHERE customer_unique_id IS NOT NULL)\n"
TOP_CUSTOMERS_SQL = WAREHOUSE_SQL + _PEOPLE + """
, spent AS (SELECT customer_unique_id, CAST(sum(total_order_value) AS DECIMAL(18,2)) AS total_spent, count(*) AS orders
            FROM people GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_unique_id) AS INTEGER) AS rank,
       customer_unique_id, total_spent, orders
FROM spent ORDER BY rank LIMIT 10
"""
CUSTOMER_LIFETIME_VALUE_SQL = WAREHOUSE_SQL + _PEOPLE + f"""
SELECT customer_unique_id, count(*) AS orders, CAST(sum(total_order_value) AS DECIMAL(18,2)) AS total_spent,
       {_ratio("sum(total_order_value)", "count(total_order_value)")} AS avg_ticket,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM people GROUP BY 1
"""
RETENTION_COHORTS_SQL = WAREHOUSE_SQL + _PEOPLE + f"""
, active AS (SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
             FROM people WHERE order_purchase_timestamp IS NOT NULL)
, cohort AS (SELECT customer_unique_id, min(month) AS cohort_month FROM active GROUP BY 1)
, counts AS (
  SELECT c.cohort_month,
         CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS months_since,
         count(*) AS active_customers
  FROM active a JOIN cohort c USING (customer_unique_id) GROUP BY 1, 2
)
SELECT cohort_month, months_since, active_customers,
       max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size,
       {_pct("active_customers", "max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month)")} AS retention_pct
FROM counts
"""
RFM_SEGMENTS_SQL = WAREHOUSE_SQL + _PEOPLE + """
, cutoff AS (SELECT max(CAST(order_purchase_timestamp AS DATE)) AS as_of FROM fact_orders)
, per AS (
  SELECT customer_unique_id, max(CAST(order_purchase_timestamp AS DATE)) AS last_day, count(*) AS frequency,
         CAST(coalesce(sum(total_order_value), 0) AS DECIMAL(18,2)) AS monetary
  FROM people GROUP BY 1
)
, ranked AS (
  SELECT customer_unique_id, CAST(datediff('day', last_day, as_of) AS INTEGER) AS recency_days, frequency, monetary,
         rank() OVER (ORDER BY datediff('day', last_day, as_of) DESC) AS rr,
         rank() OVER (ORDER BY frequency) AS fr, rank() OVER (ORDER BY monetary) AS mr,
         count(*) OVER () AS n
  FROM per, cutoff WHERE last_day IS NOT NULL
)
, scored AS (
  SELECT customer_unique_id, recency_days, frequency, monetary,
         CAST(floor(5 * (rr - 1) / n) + 1 AS INTEGER) AS r_score,
         CAST(floor(5 * (fr - 1) / n) + 1 AS INTEGER) AS f_score,
         CAST(floor(5 * (mr - 1) / n) + 1 AS INTEGER) AS m_score
  FROM ranked
)
SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
               WHEN f_score >= 4 AND r_score >= 3 THEN 'Loyal'
               WHEN f_score >= 4 THEN 'At Risk'
               WHEN r_score >= 4 THEN 'Recent'
               WHEN r_score <= 2 THEN 'Lost'
               ELSE 'Regular' END AS segment
FROM scored
"""
CUSTOMER_CHURN_SQL = WAREHOUSE_SQL + _PEOPLE + f"""
, cutoff AS (SELECT max(CAST(order_purchase_timestamp AS DATE)) AS as_of FROM fact_orders)
, last AS (SELECT customer_unique_id, max(CAST(order_purchase_timestamp AS DATE)) AS last_day FROM people GROUP BY 1)
, counts AS (
  SELECT CASE WHEN datediff('day', last_day, as_of) > 180 THEN 'churned' ELSE 'active' END AS status, count(*) AS customers
  FROM last, cutoff WHERE last_day IS NOT NULL GROUP BY 1
)
SELECT status, customers, {_pct("customers", "sum(customers) OVER ()")} AS share_pct FROM counts
"""
REPEAT_RATE_SQL = WAREHOUSE_SQL + _PEOPLE + f"""
, per AS (SELECT customer_unique_id, count(*) AS n FROM people GROUP BY 1)
SELECT count(*) AS customers, count(*) FILTER (WHERE n > 1) AS repeat_customers,
       {_pct("count(*) FILTER (WHERE n > 1)", "count(*)")} AS repeat_pct
FROM per
"""
SALES_BY_STATE_SQL = WAREHOUSE_SQL + """
SELECT customer_state, CAST(sum(total_order_value) AS DECIMAL(18,2)) AS revenue, count(*) AS orders
FROM orders_by_state GROUP BY 1
"""
AVG_SPEND_BY_REGION_SQL = WAREHOUSE_SQL + f"""
SELECT customer_state, count(total_order_value) AS orders, count(DISTINCT customer_unique_id) AS customers,
       CAST(sum(total_order_value) AS DECIMAL(18,2)) AS revenue,
       {_ratio("sum(total_order_value)", "count(total_order_value)")} AS avg_per_order,
       {_ratio("sum(total_order_value)", "count(DISTINCT customer_unique_id)")} AS avg_per_customer
FROM orders_by_state GROUP BY 1
"""
CUSTOMERS_BY_LOCATION_SQL = WAREHOUSE_SQL + """
SELECT l.location_state, l.location_city, count(DISTINCT f.customer_unique_id) AS customers, count(*) AS orders,
       CAST(sum(f.total_order_value) AS DECIMAL(18,2)) AS spend
FROM fact_orders f LEFT JOIN link_customer_location l ON f.customer_id = l.customer_id GROUP BY 1, 2
"""
CUSTOMER_CONCENTRATION_SQL = WAREHOUSE_SQL + f"""
SELECT customer_state, count(DISTINCT customer_unique_id) AS customers,
       {_pct("count(DISTINCT customer_unique_id)", "(SELECT count(DISTINCT customer_unique_id) FROM dim_customer)")} AS share_pct
FROM dim_customer GROUP BY 1
"""
STATE_SCORECARD_SQL = WAREHOUSE_SQL + f"""
SELECT customer_state, count(*) AS orders, CAST(sum(total_order_value) AS DECIMAL(18,2)) AS revenue,
       count(*) FILTER (WHERE delivery_delay IS NOT NULL AND delivery_days IS NOT NULL) AS delivered_orders,
       avg(CAST(delivery_days AS DOUBLE)) FILTER (WHERE delivery_delay IS NOT NULL AND delivery_days IS NOT NULL) AS avg_delivery_days,
       {_pct("count(*) FILTER (WHERE delivery_delay > 0 AND delivery_days IS NOT NULL)", "count(*) FILTER (WHERE delivery_delay IS NOT NULL AND delivery_days IS NOT NULL)")} AS late_pct,
       avg(avg_review_score) AS avg_review_score
FROM orders_by_state GROUP BY 1
"""
TOP_CATEGORIES_BY_REVENUE_SQL = WAREHOUSE_SQL + """
, per AS (SELECT product_category_name, CAST(coalesce(sum(price), 0) AS DECIMAL(18,2)) AS revenue, count(*) AS items
          FROM item_categories GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_category_name) AS INTEGER) AS rank, product_category_name, revenue, items
FROM per ORDER BY rank LIMIT 10
"""
TOP_CATEGORIES_BY_UNITS_SQL = WAREHOUSE_SQL + """
, per AS (SELECT product_category_name, count(*) AS items, CAST(coalesce(sum(price), 0) AS DECIMAL(18,2)) AS revenue
          FROM item_categories GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY items DESC, product_category_name) AS INTEGER) AS rank, product_category_name, items, revenue
FROM per ORDER BY rank LIMIT 10
"""
AVG_TICKET_BY_PRODUCT_SQL = WAREHOUSE_SQL + f"""
SELECT product_id, count(*) AS items, CAST(sum(price) AS DECIMAL(18,2)) AS revenue, {_ratio("sum(price)", "count(price)")} AS avg_price
FROM fact_order_items WHERE product_id IS NOT NULL GROUP BY 1
"""
TOP_PRODUCTS_SQL = WAREHOUSE_SQL + """
, per AS (SELECT product_id, count(*) AS items, CAST(coalesce(sum(price), 0) AS DECIMAL(18,2)) AS revenue
          FROM fact_order_items WHERE product_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY items DESC, product_id) AS INTEGER) AS rank, product_id, items, revenue
FROM per ORDER BY rank LIMIT 10
"""
ITEM_TICKET_DISTRIBUTION_SQL = WAREHOUSE_SQL + """
SELECT CAST(50.00 * floor(total_value / 50.00) AS DECIMAL(18,2)) AS bucket_start, count(*) AS items
FROM fact_order_items WHERE total_value IS NOT NULL GROUP BY 1
"""
PARETO_CONTRIBUTION_SQL = WAREHOUSE_SQL + f"""
, per AS (SELECT product_id AS group_key, CAST(coalesce(sum(price), 0) AS DECIMAL(18,2)) AS revenue
          FROM fact_order_items WHERE product_id IS NOT NULL GROUP BY 1)
, ranked AS (
  SELECT group_key, revenue, row_number() OVER (ORDER BY revenue DESC, group_key) AS rank,
         sum(revenue) OVER (ORDER BY revenue DESC, group_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(revenue) OVER () AS total
  FROM per
)
SELECT group_key, revenue, rank, {_pct("revenue", "total")} AS share_pct, {_pct("cum", "total")} AS cumulative_pct
FROM ranked
"""
CATEGORY_PARETO_SQL = WAREHOUSE_SQL + f"""
, per AS (SELECT product_category_name AS group_key, CAST(coalesce(sum(price), 0) AS DECIMAL(18,2)) AS revenue
          FROM item_categories GROUP BY 1)
, ranked AS (
  SELECT group_key, revenue, row_number() OVER (ORDER BY revenue DESC, group_key) AS rank,
         sum(revenue) OVER (ORDER BY revenue DESC, group_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(revenue) OVER () AS total
  FROM per
)
SELECT group_key, revenue, rank, {_pct("revenue", "total")} AS share_pct, {_pct("cum", "total")} AS cumulative_pct
FROM ranked
"""
TOP_SELLERS_SQL = WAREHOUSE_SQL + """
, per AS (SELECT seller_id, CAST(coalesce(sum(price), 0) AS DECIMAL(18,2)) AS revenue, count(*) AS items,
                 count(DISTINCT order_id) AS orders
          FROM fact_order_items WHERE seller_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank, seller_id, revenue, items, orders
FROM per ORDER BY rank LIMIT 10
"""
_SELLER_ORDERS = """, seller_orders AS (
  SELECT p.seller_id, f.* EXCLUDE (customer_id)
  FROM (SELECT DISTINCT seller_id, order_id FROM fact_order_items WHERE seller_id IS NOT NULL) p
  JOIN fact_orders f ON p.order_id = f.order_id
)
"""
WORST_DELIVERY_SELLERS_SQL = WAREHOUSE_SQL + _SELLER_ORDERS + """
, per AS (SELECT seller_id, count(*) AS delivered_orders, avg(CAST(delivery_delay AS DOUBLE)) AS avg_delay,
                 avg(CAST(delivery_days AS DOUBLE)) AS avg_delivery_days
          FROM seller_orders WHERE delivery_delay IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY avg_delay DESC, seller_id) AS INTEGER) AS rank, seller_id, delivered_orders, avg_delay, avg_delivery_days
FROM per ORDER BY rank LIMIT 10
"""
SELLER_SCORECARD_SQL = WAREHOUSE_SQL + _SELLER_ORDERS + f"""
, sales AS (SELECT seller_id, CAST(coalesce(sum(price), 0) AS DECIMAL(18,2)) AS revenue, count(*) AS items,
                   count(DISTINCT order_id) AS orders
            FROM fact_order_items WHERE seller_id IS NOT NULL GROUP BY 1)
, service AS (SELECT seller_id, count(delivery_delay) AS delivered_orders,
                     count(*) FILTER (WHERE delivery_delay > 0) AS late, avg(avg_review_score) AS avg_review_score
              FROM seller_orders GROUP BY 1)
SELECT s.seller_id, s.revenue, s.items, s.orders, coalesce(v.delivered_orders, 0) AS delivered_orders,
       {_pct("v.late", "v.delivered_orders")} AS late_pct, v.avg_review_score
FROM sales s LEFT JOIN service v USING (seller_id)
"""
SELLER_DISTRIBUTION_SQL = WAREHOUSE_SQL + f"""
SELECT seller_state, seller_city, count(*) AS sellers, {_pct("count(*)", "(SELECT count(*) FROM dim_seller)")} AS share_pct
FROM dim_seller GROUP BY 1, 2
"""
SELLER_CUSTOMER_STATE_FLOWS_SQL = WAREHOUSE_SQL + """
SELECT s.seller_state, c.customer_state, count(*) AS items, CAST(coalesce(sum(i.price), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(i.freight_value), 0) AS DECIMAL(18,2)) AS freight
FROM fact_order_items i LEFT JOIN dim_seller s ON i.seller_id = s.seller_id
LEFT JOIN dim_customer c ON i.customer_id = c.customer_id GROUP BY 1, 2
"""
SELLER_CUSTOMER_DISTANCE_SQL = WAREHOUSE_SQL + """
, points AS (SELECT location_key, latitude, longitude FROM dim_location WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
, pairs AS (
  SELECT i.freight_value, f.delivery_days, sp.latitude AS slat, sp.longitude AS slng, cp.latitude AS clat, cp.longitude AS clng
  FROM fact_order_items i
  JOIN link_seller_location s ON i.seller_id = s.seller_id JOIN points sp ON s.location_key = sp.location_key
  JOIN link_customer_location c ON i.customer_id = c.customer_id JOIN points cp ON c.location_key = cp.location_key
  LEFT JOIN fact_orders f ON i.order_id = f.order_id
)
, dist AS (
  SELECT *, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(clat - slat) / 2), 2)
           + cos(radians(slat)) * cos(radians(clat)) * pow(sin(radians(clng - slng) / 2), 2)))) AS km
  FROM pairs
)
SELECT CASE WHEN km < 50 THEN '0-50' WHEN km < 200 THEN '50-200' WHEN km < 500 THEN '200-500'
            WHEN km < 1000 THEN '500-1000' ELSE '1000+' END AS band,
       count(*) AS items, avg(km) AS avg_distance_km, avg(CAST(freight_value AS DOUBLE)) AS avg_freight,
       avg(CAST(delivery_days AS DOUBLE)) AS avg_delivery_days
FROM dist GROUP BY 1
"""
PAYMENT_TYPE_MIX_SQL = WAREHOUSE_SQL + f"""
, pay_rows AS (SELECT DISTINCT * FROM stg_order_payments)
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DECIMAL(18,2)) AS total_value,
       {_pct("sum(payment_value)", "(SELECT sum(payment_value) FROM pay_rows)")} AS value_share_pct,
       avg(CAST(payment_installments AS DOUBLE)) AS avg_installments
FROM pay_rows GROUP BY 1
"""
PAYMENT_RECONCILIATION_SQL = WAREHOUSE_SQL + """
, paid AS (SELECT order_id, sum(payment_value) AS paid, count(*) AS n
           FROM (SELECT DISTINCT * FROM stg_order_payments) WHERE order_id IS NOT NULL GROUP BY 1)
, cmp AS (
  SELECT f.order_id, CAST(coalesce(f.total_order_value, 0) + coalesce(f.total_freight, 0) AS DECIMAL(18,2)) AS billed,
         CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS paid, p.n
  FROM fact_orders f LEFT JOIN paid p ON f.order_id = p.order_id
)
SELECT order_id, billed, paid, CAST(paid - billed AS DECIMAL(18,2)) AS difference,
       CASE WHEN n IS NULL THEN 'unpaid' ELSE 'mismatch' END AS status
FROM cmp WHERE abs(paid - billed) > 0.01
"""
MARKET_BASKET_PAIRS_SQL = WAREHOUSE_SQL + """
, basket AS (SELECT DISTINCT order_id, product_id FROM fact_order_items WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""
SALES_CUBE_SQL = WAREHOUSE_SQL + """
, sold AS (
  SELECT date_trunc('month', strptime(CAST(i.date_key AS VARCHAR), '%Y%m%d'))::DATE AS month_start, c.customer_state,
         coalesce(p.product_category_name, 'unknown') AS product_category_name, i.price, i.order_id, c.customer_unique_id
  FROM fact_order_items i LEFT JOIN dim_customer c ON i.customer_id = c.customer_id
  LEFT JOIN dim_product p ON i.product_id = p.product_id
)
SELECT CASE WHEN grouping(month_start, customer_state, product_category_name) = 7 THEN 'total' ELSE concat_ws(',',
         CASE WHEN grouping(month_start) = 0 THEN 'month_start' END, CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END,
         CASE WHEN grouping(product_category_name) = 0 THEN 'product_category_name' END) END AS level,
       month_start, customer_state, product_category_name, count(*) AS items,
       CAST(coalesce(sum(price), 0) AS DECIMAL(18,2)) AS revenue, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS customers
FROM sold GROUP BY CUBE (month_start, customer_state, product_category_name)
"""
CUSTOMER_STATE_MIGRATION_SQL = WAREHOUSE_SQL + """
, bought AS (SELECT f.customer_unique_id, c.customer_state, f.order_purchase_timestamp AS bought_at
             FROM fact_orders f JOIN dim_customer c ON f.customer_id = c.customer_id
             WHERE f.customer_unique_id IS NOT NULL AND c.customer_state IS NOT NULL)
SELECT customer_unique_id, customer_state, count(*) AS orders, min(bought_at) AS first_purchase, max(bought_at) AS last_purchase
FROM bought WHERE customer_unique_id IN (SELECT customer_unique_id FROM bought GROUP BY 1 HAVING count(DISTINCT customer_state) > 1)
GROUP BY 1, 2
"""
CATEGORY_DELIVERY_PERFORMANCE_SQL = WAREHOUSE_SQL + f"""
, sold AS (
  SELECT DISTINCT coalesce(p.product_category_name, 'unknown') AS category, i.order_id, i.seller_id, f.delivery_delay AS delay
  FROM fact_order_items i JOIN fact_orders f ON i.order_id = f.order_id LEFT JOIN dim_product p ON i.product_id = p.product_id
  WHERE f.delivery_delay IS NOT NULL
)
, usual AS (SELECT seller_id, avg(delay) AS mean FROM (SELECT DISTINCT seller_id, order_id, delay FROM sold) GROUP BY 1)
, own AS (SELECT category, count(*) AS n, count(*) FILTER (delay > 0) AS late, avg(delay) AS mean
          FROM (SELECT DISTINCT category, order_id, delay FROM sold) GROUP BY 1)
, theirs AS (SELECT s.category, avg(u.mean) AS mean FROM sold s JOIN usual u ON s.seller_id = u.seller_id GROUP BY 1)
SELECT o.category AS product_category_name, o.n AS delivered_orders, {_pct("o.late", "o.n")} AS late_pct, o.mean AS avg_delay,
       t.mean AS seller_avg_delay
FROM own o LEFT JOIN theirs t ON o.category = t.category
"""

SELLER_RESPONSE_TIMES_SQL = WAREHOUSE_SQL + """
, answers AS (SELECT DISTINCT order_id, review_id, review_creation_date AS created, review_answer_timestamp AS answered
              FROM stg_order_reviews WHERE review_creation_date IS NOT NULL)
, sold AS (SELECT DISTINCT order_id, seller_id FROM fact_order_items WHERE seller_id IS NOT NULL)
, hours AS (SELECT seller_id, CAST(date_trunc('month', created) AS DATE) AS month_start, date_diff('second', created, answered) / 3600.0 AS h
            FROM answers JOIN sold USING (order_id))
SELECT seller_id, month_start, count(*) AS reviews, count(h) AS answered_reviews, CAST(avg(h) AS DOUBLE) AS avg_hours, CAST(median(h) AS DOUBLE) AS median_hours
FROM hours GROUP BY 1, 2
"""

NEAREST_SELLER_SAVINGS_SQL = WAREHOUSE_SQL + """
, points AS (SELECT location_key, latitude, longitude FROM dim_location WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
, placed AS (
  SELECT i.product_id, c.customer_state, sp.latitude AS slat, sp.longitude AS slng, cp.latitude AS clat, cp.longitude AS clng
  FROM fact_order_items i
  JOIN link_seller_location s ON i.seller_id = s.seller_id JOIN points sp ON s.location_key = sp.location_key
  JOIN link_customer_location c ON i.customer_id = c.customer_id JOIN points cp ON c.location_key = cp.location_key
  WHERE i.product_id IS NOT NULL
)
, offers AS (SELECT DISTINCT product_id, slat AS olat, slng AS olng FROM placed)
, places AS (SELECT DISTINCT product_id, clat, clng FROM placed)
, nearest AS (
  SELECT p.product_id, clat, clng, min(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(clat - olat) / 2), 2)
           + cos(radians(olat)) * cos(radians(clat)) * pow(sin(radians(clng - olng) / 2), 2))))) AS nearest_km
  FROM places p JOIN offers o ON p.product_id = o.product_id GROUP BY 1, 2, 3
)
, both_ways AS (
  SELECT customer_state, nearest_km, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(clat - slat) / 2), 2)
           + cos(radians(slat)) * cos(radians(clat)) * pow(sin(radians(clng - slng) / 2), 2)))) AS km
  FROM placed JOIN nearest USING (product_id, clat, clng)
)
SELECT customer_state, count(*) AS items, avg(km) AS avg_distance_km, avg(nearest_km) AS avg_nearest_km,
       count(*) FILTER (WHERE nearest_km < km - 1) AS improvable_items
FROM both_ways GROUP BY 1
"""
