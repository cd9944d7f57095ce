"""Whole-layer jobs: write the staging layer and the warehouse, and refresh them.

Every job writes complete tables with ``overwrite``, so a rerun after a stop
replaces partial output with the same tables. Intermediate tables that later
steps reuse (dimensions, the item fact) are written first and read back,
which cuts the plan's lineage and keeps a lost executor from recomputing the
whole chain.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mercato.operators import warehouse as dw
from mercato.plans.layers import Layers
from mercato.plans.storage import PARTITION_COLUMN, read_table, stable_dir
from mercato.plans.warehouse_sql import WAREHOUSE_SQL

STAGED_TABLES = (
    "customers",
    "geolocation",
    "order_items",
    "order_payments",
    "order_reviews",
    "orders",
    "products",
    "sellers",
    "product_category_name_translation",
)

WAREHOUSE_TABLES = (
    "dim_customer",
    "dim_product",
    "dim_seller",
    "dim_location",
    "dim_date",
    "fact_orders",
    "fact_order_items",
)

# Key of each warehouse table's storage buckets. Rows are stored in
# ``key_bucket`` partitions (a hash of the key), so an incremental refresh
# rewrites only the buckets that hold changed keys.
BUCKET_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_seller": "seller_id",
    "dim_location": "zip_code_prefix",
    "fact_orders": "order_id",
    "fact_order_items": "order_id",
}
DEFAULT_BUCKETS = 64
# Folder below a warehouse that records how its tables are bucketed.
LAYOUT = "layout"


class ReconciliationError(RuntimeError):
    """Written tables disagree where they must agree."""


def bucket_of(key: str, buckets: int = DEFAULT_BUCKETS):
    """Storage bucket of a key: the hash that ``repartition`` deals rows by, so each task holds one bucket."""
    return F.pmod(F.hash(F.col(key)), F.lit(buckets)).cast("int")


def write_table(
    df: DataFrame,
    path: str,
    bucket_key: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
    sums: tuple[str, ...] = (),
) -> dict:
    """Write ``df`` as the complete table at ``path``, replacing earlier output.

    Returns the written row count (and the sums of ``sums`` columns), observed
    while writing rather than by reading the table again. A bucketed table is
    first clustered by bucket, so each bucket is written by one task as one
    file instead of one file per task and bucket.
    """
    seen = Observation()
    metrics = [F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in sums]]
    if bucket_key is None:
        df.observe(seen, *metrics).write.mode("overwrite").parquet(path)
    else:
        bucketed = df.withColumn(PARTITION_COLUMN, bucket_of(bucket_key, buckets))
        clustered = bucketed.repartition(buckets, bucket_key).observe(seen, *metrics)
        clustered.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(path)
    return dict(seen.get)


def count_rows(spark: SparkSession, path: str) -> int:
    return read_table(spark, path).count()


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def write_staging(spark: SparkSession, layers: Layers, out: str) -> dict[str, tuple[int, int]]:
    """Stage and write the nine tables below ``out``; return (raw, staged) row counts.

    Staged rows are counted while writing; raw rows are counted on their own
    (a scan that reads no columns), so the report checks one against the other.
    """
    counts = {}
    for table in STAGED_TABLES:
        staged = int(write_table(layers.staged(table), f"{out}/{table}")["rows"])
        counts[table] = (layers.raw(table).count(), staged)
    return counts


def build_staging_layer(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stage all nine raw tables below ``root``, write them, report row counts per table."""
    out = out_dir or stable_dir(spark, "staging", root)
    counts = write_staging(spark, Layers(spark, root), out)
    rows = [(t, raw, staged) for t, (raw, staged) in counts.items()]
    return _report(spark, rows, "table_name string, raw_rows bigint, staged_rows bigint")


def default_buckets(spark: SparkSession) -> int:
    """Storage buckets per table: the session's shuffle parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_BUCKETS)))


def read_buckets(spark: SparkSession, warehouse: str) -> int:
    """The bucket count a warehouse was written with."""
    return int(spark.read.parquet(f"{warehouse}/{LAYOUT}").first()["buckets"])


def write_warehouse(spark: SparkSession, layers: Layers, out: str, buckets: int | None = None) -> dict[str, int]:
    """Build and write the seven warehouse tables below ``out``; return their row counts.

    Dimensions come first and are read back for the facts; the order fact is
    built from the written item fact. Row counts and revenue are observed
    while writing, and the job fails if the two facts disagree on revenue or
    item count. Tables are stored in ``buckets`` hash buckets of their key
    (by default the shuffle parallelism), recorded for later refreshes.
    """
    buckets = buckets or default_buckets(spark)
    spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(f"{out}/{LAYOUT}")
    paths = {t: f"{out}/{t}" for t in WAREHOUSE_TABLES}
    written: dict[str, dict] = {}

    def write(table: str, df: DataFrame, sums: tuple[str, ...] = ()) -> None:
        written[table] = write_table(df, paths[table], BUCKET_KEYS.get(table), buckets, sums)

    write("dim_location", layers.dim_location)
    locations = read_table(spark, paths["dim_location"])
    write("dim_customer", dw.link_customer_location(layers.dim_customer, locations))
    write("dim_seller", dw.link_seller_location(layers.dim_seller, locations))
    write("dim_product", layers.dim_product)
    write("dim_date", layers.dim_date)

    # Both facts need each order's current row; keep it rather than rebuild it.
    current = layers.current_orders.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write("fact_order_items", dw.fact_order_items(layers.order_items, current), ("price",))
        items = read_table(spark, paths["fact_order_items"])
        customers = read_table(spark, paths["dim_customer"])
        orders = dw.fact_orders(current, items, layers.order_reviews, customers)
        write("fact_orders", orders, ("total_order_value", "total_items"))
    finally:
        current.unpersist()

    o, i = written["fact_orders"], written["fact_order_items"]
    if (o["total_order_value"] or 0) != (i["price"] or 0) or (o["total_items"] or 0) != i["rows"]:
        raise ReconciliationError(
            f"order fact {o['total_order_value']}/{o['total_items']} != item fact {i['price']}/{i['rows']}"
        )
    return {t: int(written[t]["rows"]) for t in WAREHOUSE_TABLES}


def check_facts(spark: SparkSession, fact_orders: DataFrame, fact_items: DataFrame) -> None:
    """Both facts must give the same revenue and item count."""
    o = fact_orders.agg(F.sum("total_order_value").alias("v"), F.sum("total_items").alias("n")).first()
    i = fact_items.agg(F.sum("price").alias("v"), F.count(F.lit(1)).alias("n")).first()
    if (o["v"] or 0) != (i["v"] or 0) or (o["n"] or 0) != (i["n"] or 0):
        raise ReconciliationError(f"order fact {o['v']}/{o['n']} != item fact {i['v']}/{i['n']}")


def build_warehouse(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the five dimensions and two facts from the raw tables below ``root``."""
    out = out_dir or stable_dir(spark, "warehouse", root)
    counts = write_warehouse(spark, Layers(spark, root), out)
    return _report(spark, [(t, counts[t]) for t in WAREHOUSE_TABLES], "table_name string, rows bigint")



def refresh_warehouse_end_to_end(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Append the exports landed below ``root`` to raw, restage and rebuild, resuming after a stop."""
    from mercato.plans.refresh import refresh_end_to_end

    return refresh_end_to_end(spark, root, out_dir or stable_dir(spark, "end_to_end", root))


# DuckDB statements of the job reports over the raw tables (used to check them).
STAGING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {raw}) AS raw_rows, "
    f"(SELECT count(*) FROM {staged}) AS staged_rows"
    for table, raw, staged in (
        ("customers", "mkt_customers", "mkt_customers"),
        ("geolocation", "mkt_geolocation", "mkt_geolocation"),
        ("order_items", "mkt_order_items", "mkt_order_items"),
        ("order_payments", "mkt_order_payments", "mkt_order_payments"),
        ("order_reviews", "mkt_order_reviews", "mkt_order_reviews"),
        ("orders", "mkt_orders", "mkt_orders"),
        ("products", "mkt_products", "mkt_products"),
        ("sellers", "mkt_sellers", "mkt_sellers"),
        (
            "product_category_name_translation",
            "mkt_category_translation",
            "(SELECT DISTINCT regexp_replace(regexp_replace(product_category_name, '[\\p{Cc}\\p{Cf}]', '', 'g'), "
            "'^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS k FROM mkt_category_translation "
            "WHERE product_category_name IS NOT NULL)",
        ),
    )
)

WAREHOUSE_COUNTS_SQL = WAREHOUSE_SQL + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {view}) AS rows"
    for table, view in (
        ("dim_customer", "link_customer_location"),
        ("dim_product", "dim_product"),
        ("dim_seller", "link_seller_location"),
        ("dim_location", "dim_location"),
        ("dim_date", "range(DATE '2016-01-01', DATE '2021-01-01', INTERVAL 1 DAY)"),
        ("fact_orders", "fact_orders"),
        ("fact_order_items", "fact_order_items"),
    )
)
