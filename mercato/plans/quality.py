"""Data-quality reports over a landing folder of raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import quality as q
from mercato.operators import validation as v
from mercato.operators.staging import CONVERSIONS
from mercato.plans.layers import Layers, StoredWarehouse
from mercato.plans.storage import fresh_dir, saved
from mercato.plans.warehouse_sql import CLEAN_CITY_SQL, WAREHOUSE_SQL

# Raw tables whose staging keeps one row per raw row.
ROW_PRESERVING = (
    "customers",
    "geolocation",
    "order_items",
    "order_payments",
    "order_reviews",
    "orders",
    "products",
    "sellers",
)


def clean_city_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw geolocation city with its cleaned form and sample count."""
    return q.clean_city_audit(Layers(spark, root).raw("geolocation"))


def type_conversion_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per typed staging column: raw values present and how many failed to convert."""
    w = Layers(spark, root)
    parts = [q.conversion_failures(t, w.raw(t), conv) for t, conv in CONVERSIONS.items()]
    return q.type_conversion_audit(parts)


def validate_layers(spark: SparkSession, root: str, warehouse: StoredWarehouse | None = None, out_dir: str | None = None) -> DataFrame:
    """Check every row of the raw, staging and warehouse layers: rows checked and failed per rule.

    Failing rows go to the table ``quarantine`` below ``out_dir`` (a new folder
    by default) with their ``table_name``, ``layer``, ``rule`` and the ``row``
    as JSON; a rerun replaces it. The checked tables are only read, each in one
    scan. The warehouse layer is built from ``root`` unless a stored one is
    given.
    """
    out = out_dir or fresh_dir(spark, "validate_layers")
    w = Layers(spark, root)
    whole = lambda df: F.struct(*df.columns)
    found = []

    def check(table: str, df: DataFrame, rules: list[v.Rule]) -> None:
        found.extend(v.check_rows(df, rules, f"{out}/quarantine/table_name={table}"))

    # Orders are checked as landed and as staged, in the same scan.
    orders, typed = w.raw("orders"), CONVERSIONS["orders"]
    as_staged = F.struct(*[typed[c](F.col(c)).alias(c) if c in typed else F.col(c) for c in orders.columns])
    check(
        "orders",
        orders.select(whole(orders).alias("landed"), as_staged.alias("staged")),
        [
            v.Rule("raw", "orders_key", v.blank(F.col("landed.order_id")), F.col("landed")),
            v.Rule("staging", "orders_times", v.order_times_rule("staged"), F.col("staged")),
        ],
    )
    for table, key in (("customers", "customer_id"), ("products", "product_id"), ("sellers", "seller_id")):
        df = w.raw(table)
        check(table, df, [v.Rule("raw", f"{table}_key", v.blank(F.col(key)), whole(df))])
    amounts = lambda *columns: reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in columns])
    places = [(F.col("geolocation_lat"), -34, 6), (F.col("geolocation_lng"), -74, -28)]
    for table, rule, fails in (
        ("order_items", "order_items_amounts", amounts("price", "freight_value")),
        ("order_payments", "order_payments_amounts", amounts("payment_value")),
        ("order_reviews", "order_reviews_score", v.outside(F.col("review_score"), 1, 5)),
        ("geolocation", "geolocation_place", reduce(lambda a, b: a | b, [F.coalesce(v.outside(*p), F.lit(False)) for p in places])),
    ):
        df = w.staged(table)
        check(table, df, [v.Rule("staging", rule, fails, whole(df))])
    built = warehouse or w
    facts = warehouse.fact_order_items if warehouse else saved(w.fact_order_items, "checked-items")
    dimensions = {"product_id": built.dim_product, "seller_id": built.dim_seller, "customer_id": built.dim_customer}
    rules = [v.Rule("warehouse", f"items_{c.removesuffix('_id')}", F.col(f"no_{c}"), whole(facts)) for c in dimensions]
    check("fact_order_items", v.with_missing(facts, dimensions), rules)
    return spark.createDataFrame(found, "layer string, rule string, checked_rows bigint, failed_rows bigint")


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys held by two or more raw rows, with copies and distinct versions, for every raw table."""
    w = Layers(spark, root)
    parts = [q.duplicate_keys(t, w.raw(t)) for t in q.NATURAL_KEYS]
    return reduce(DataFrame.unionByName, parts)


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Per reference between raw tables: child rows, NULL references and references to nothing."""
    w = Layers(spark, root)
    parts = [
        q.orphan_references(child, w.raw(child), col, w.raw(parent), pcol)
        for child, col, parent, pcol in q.REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)


def missing_category_translations(spark: SparkSession, root: str) -> DataFrame:
    """Product categories the lookup cannot translate, with their products and items."""
    w = Layers(spark, root)
    return q.missing_category_translations(w.raw("products"), w.category_translation, w.raw("order_items"))


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Checks that staging keeps row counts, both facts agree and links add no rows."""
    w = Layers(spark, root)
    raw = {t: w.raw(t) for t in ROW_PRESERVING}
    staged = {t: w.staged(t) for t in ROW_PRESERVING}
    return q.layer_reconciliation(
        spark,
        raw,
        staged,
        w.fact_orders,
        w.fact_order_items,
        w.dim_customer,
        w.customer_locations,
        w.dim_seller,
        w.seller_locations,
    )



# DuckDB statements of the quality reports over the raw tables.
CLEAN_CITY_AUDIT_SQL = f"""
SELECT geolocation_city, {CLEAN_CITY_SQL('geolocation_city')} AS cleaned, count(*) AS samples
FROM mkt_geolocation GROUP BY 1
"""


def _typed_sql() -> str:
    from mercato.plans.warehouse_sql import _dec, _time

    rules = {
        "orders": [(c, _time(c)) for c in ("order_purchase_timestamp", "order_approved_at",
                                           "order_delivered_carrier_date", "order_delivered_customer_date",
                                           "order_estimated_delivery_date")],
        "order_items": [("order_item_id", _dec("order_item_id", 3, 0)), ("shipping_limit_date", _time("shipping_limit_date")),
                        ("price", _dec("price", 18, 2)), ("freight_value", _dec("freight_value", 18, 2))],
        "order_payments": [("payment_sequential", _dec("payment_sequential", 3, 0)),
                           ("payment_installments", _dec("payment_installments", 3, 0)),
                           ("payment_value", _dec("payment_value", 18, 2))],
        "order_reviews": [("review_score", _dec("review_score", 3, 0)),
                          ("review_creation_date", _time("review_creation_date")),
                          ("review_answer_timestamp", _time("review_answer_timestamp"))],
        "products": [(c, _dec(c, d, 0)) for c, d in (("product_name_lenght", 3), ("product_description_lenght", 5),
                                                     ("product_photos_qty", 3), ("product_weight_g", 5),
                                                     ("product_length_cm", 3), ("product_height_cm", 3),
                                                     ("product_width_cm", 3))],
        "geolocation": [("geolocation_lat", _dec("geolocation_lat", 9, 6)), ("geolocation_lng", _dec("geolocation_lng", 9, 6))],
    }
    parts = []
    for table, cols in rules.items():
        for col, expr in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, count({col}) AS raw_values, "
                f"count(*) FILTER (WHERE {col} IS NOT NULL AND ({expr}) IS NULL) AS failed FROM mkt_{table}"
            )
    body = "\nUNION ALL\n".join(parts)
    return (
        f"SELECT table_name, column_name, raw_values, failed, "
        f"100.0 * CAST(failed AS DOUBLE) / CAST(nullif(raw_values, 0) AS DOUBLE) AS failed_pct FROM ({body})"
    )


TYPE_CONVERSION_AUDIT_SQL = _typed_sql()


def _duplicates_sql() -> str:
    keys = {
        "orders": ("mkt_orders", ["order_id"]),
        "order_items": ("mkt_order_items", ["order_id", "order_item_id"]),
        "order_payments": ("mkt_order_payments", ["order_id", "payment_sequential"]),
        "order_reviews": ("mkt_order_reviews", ["review_id", "order_id"]),
        "customers": ("mkt_customers", ["customer_id"]),
        "sellers": ("mkt_sellers", ["seller_id"]),
        "products": ("mkt_products", ["product_id"]),
        "product_category_name_translation": ("mkt_category_translation", ["product_category_name"]),
    }
    parts = []
    for table, (src, cols) in keys.items():
        not_null = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        key = " || '|' || ".join(cols)
        parts.append(
            f"SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS copies, "
            f"count(DISTINCT {src}) AS versions FROM {src} WHERE {not_null} GROUP BY {', '.join(cols)} HAVING count(*) >= 2"
        )
    return "\nUNION ALL\n".join(parts)


DUPLICATE_KEY_REPORT_SQL = _duplicates_sql()


def _orphans_sql() -> str:
    parts = []
    for child, col, parent, pcol in q.REFERENCES:
        c, p = f"mkt_{child}", f"mkt_{parent}"
        orphan = f"{col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)"
        parts.append(
            f"SELECT '{child}.{col}' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE {col} IS NULL) AS null_rows, "
            f"count(*) FILTER (WHERE {orphan}) AS orphan_rows, count(DISTINCT {col}) FILTER (WHERE {orphan}) AS orphan_values FROM {c}"
        )
    return "\nUNION ALL\n".join(parts)


ORPHAN_REFERENCE_REPORT_SQL = _orphans_sql()

MISSING_CATEGORY_TRANSLATIONS_SQL = WAREHOUSE_SQL + """
, cats AS (SELECT product_id, regexp_replace(product_category_name, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS product_category_name
           FROM mkt_products WHERE product_category_name IS NOT NULL)
, missing AS (SELECT * FROM cats WHERE product_category_name NOT IN (SELECT product_category_name FROM stg_category_translation))
, ids AS (SELECT DISTINCT product_category_name, product_id FROM missing WHERE product_id IS NOT NULL)
, items AS (SELECT i.product_category_name, count(*) AS items FROM ids i JOIN mkt_order_items o ON o.product_id = i.product_id GROUP BY 1)
SELECT m.product_category_name, count(*) AS products, coalesce(max(i.items), 0) AS items
FROM missing m LEFT JOIN items i USING (product_category_name) GROUP BY 1
"""


def _reconciliation_sql() -> str:
    tables = ("customers", "geolocation", "order_items", "order_payments", "order_reviews", "orders", "products", "sellers")
    checks = [(f"rows_{t}", f"(SELECT count(*) FROM mkt_{t})", f"(SELECT count(*) FROM stg_{t})") for t in tables]
    checks += [
        ("fact_revenue", "(SELECT sum(total_order_value) FROM fact_orders)", "(SELECT sum(price) FROM fact_order_items)"),
        ("fact_items", "(SELECT sum(total_items) FROM fact_orders)", "(SELECT count(*) FROM fact_order_items)"),
        ("customer_link", "(SELECT count(*) FROM dim_customer)", "(SELECT count(*) FROM link_customer_location)"),
        ("seller_link", "(SELECT count(*) FROM dim_seller)", "(SELECT count(*) FROM link_seller_location)"),
    ]
    rows = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS check_name, CAST(coalesce({left}, 0) AS DECIMAL(38,2)) AS left_value, "
        f"CAST(coalesce({right}, 0) AS DECIMAL(38,2)) AS right_value"
        for name, left, right in checks
    )
    return WAREHOUSE_SQL + f", checks AS ({rows}) SELECT *, left_value = right_value AS matches FROM checks"


LAYER_RECONCILIATION_SQL = _reconciliation_sql()


def _validity_sql() -> str:
    blank = lambda c: rf"coalesce(regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '') = ''"
    times = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    late = " OR ".join(f"{b} < {a}" for i, a in enumerate(times) for b in times[i + 1 :])
    absent = lambda c, dim: f"{c} IS NULL OR {c} NOT IN (SELECT {c} FROM {dim})"
    rules = [("raw", f"{t}_key", f"mkt_{t}", blank(key)) for t, key in (("orders", "order_id"), ("customers", "customer_id"), ("products", "product_id"), ("sellers", "seller_id"))]
    rules += [
        ("staging", "orders_times", "stg_orders", late),
        ("staging", "order_items_amounts", "stg_order_items", "price < 0 OR freight_value < 0"),
        ("staging", "order_payments_amounts", "stg_order_payments", "payment_value < 0"),
        ("staging", "order_reviews_score", "stg_order_reviews", "review_score NOT BETWEEN 1 AND 5"),
        ("staging", "geolocation_place", "stg_geolocation", "geolocation_lat NOT BETWEEN -34 AND 6 OR geolocation_lng NOT BETWEEN -74 AND -28"),
        *[("warehouse", f"items_{d}", "fact_order_items", absent(f"{d}_id", f"dim_{d}")) for d in ("product", "seller", "customer")],
    ]
    return WAREHOUSE_SQL + "\nUNION ALL\n".join(
        f"SELECT '{layer}' AS layer, '{rule}' AS rule, count(*) AS checked_rows, count(*) FILTER (WHERE {fails}) AS failed_rows FROM {table}"
        for layer, rule, table, fails in rules
    )


VALIDATE_LAYERS_SQL = _validity_sql()
