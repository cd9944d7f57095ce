"""The raw landing layer: nine all-text tables and their declared columns.

Raw tables keep every value exactly as the export held it. Reading one
selects the declared columns by name, so extra columns in the storage are
ignored and the scan reads only what a plan uses (column pruning reaches the
Parquet reader).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.plans.storage import saved

# Declared columns of the nine raw tables, in table order ("lenght" is the
# source's spelling). Every column is nullable text.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "product_category_name_translation": (
        "product_category_name",
        "product_category_name_english",
    ),
}

# Storage names of the raw tables in a landing folder.
RAW_FILES: dict[str, str] = {
    "customers": "mkt_customers",
    "geolocation": "mkt_geolocation",
    "order_items": "mkt_order_items",
    "order_payments": "mkt_order_payments",
    "order_reviews": "mkt_order_reviews",
    "orders": "mkt_orders",
    "products": "mkt_products",
    "sellers": "mkt_sellers",
    "product_category_name_translation": "mkt_category_translation",
}

# Physical lines of the delimited export files waiting in the landing folder.
EXPORT_LINES_FILE = "mkt_export_lines"

# Text width of every raw column but the unbounded review message.
RAW_WIDTH = 255
UNBOUNDED_COLUMNS = frozenset({"review_comment_message"})


def raw_schema(table: str) -> T.StructType:
    """All-text schema of a raw table."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


def table_path(root: str, name: str) -> str:
    """Path of a stored table ``name`` below ``root`` (a Parquet file or folder)."""
    return os.path.join(root, f"{name}.parquet")


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one raw table from ``root``, shaped as its declared text columns."""
    df = spark.read.parquet(table_path(root, RAW_FILES[table]))
    return land_raw(df, table)


def land_raw(df: DataFrame, table: str) -> DataFrame:
    """Shape any DataFrame as a raw table: declared columns, in order, as text.

    Columns the input lacks become NULL.
    """
    present = set(df.columns)
    return df.selectExpr(
        *[f"CAST(`{c}` AS STRING) AS `{c}`" if c in present else f"CAST(NULL AS STRING) AS `{c}`" for c in RAW_COLUMNS[table]]
    )


def read_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the table of export-file lines: ``file_name``, ``line_no``, ``line``."""
    return spark.read.parquet(table_path(root, EXPORT_LINES_FILE)).select(
        "file_name", F.col("line_no").cast("long").alias("line_no"), "line"
    )


def read_export_files(spark: SparkSession, landing: str, glob: str = "*.csv") -> DataFrame:
    """Read the delimited files below ``landing`` as export lines (``file_name``, ``line_no``, ``line``).

    ``file_name`` is the path below ``landing``; files are found recursively
    and matched by ``glob``. Lines end at line feeds (a final line feed ends
    the last line rather than starting an empty one); carriage returns stay.

    A large file is read by many tasks, one block each. A line's number is its
    place in its block plus the lines of the blocks before it, which takes one
    row for each block. The lines are stored before they are numbered, so the
    numbers hold however often they are read.
    """
    base = landing.rstrip("/")
    # Paths come back as URIs (file:/..., hdfs://host/...); keep what follows the landing folder.
    relative = F.regexp_replace("_metadata.file_path", r"^.*?" + _regex_escape(base.split(":", 1)[-1].lstrip("/")) + "/", "")
    lines = spark.read.text(landing, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=glob).select(
        relative.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    lines = saved(lines, "landed-lines")
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("lines"), F.min("place").alias("first"))
    blocks = blocks.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    number = F.col("before") + F.col("place") - F.col("first") + 1
    return lines.join(blocks, ["file_name", "block"]).select("file_name", number.alias("line_no"), "line")


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch not in "/_" else ch for ch in text)
