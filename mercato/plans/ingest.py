"""Loading the landed export files (held as a table of lines) into raw tables.

Each function loads into a new folder below the shared output folder and
returns the raw table it wrote, read back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from mercato.plans.storage import fresh_dir
from mercato.sources import ingest
from mercato.sources.landing import load_landing
from mercato.sources.raw import RAW_COLUMNS, raw_schema, read_export_lines


def _read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    cols = list(RAW_COLUMNS[table])
    return spark.read.schema(raw_schema(table)).parquet(path).select(*cols)


def ingest_review_exports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Tolerant load of every review export into a raw review table (rejects logged)."""
    out = out_dir or fresh_dir(spark, "ingest_review_exports")
    lines = read_export_lines(spark, root)
    ingest.load_review_exports(lines, f"{out}/raw/order_reviews", f"{out}/rejects")
    return _read_table(spark, f"{out}/raw/order_reviews", "order_reviews")


def ingest_translation_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Strict load of the category translation file into the raw lookup table."""
    out = out_dir or fresh_dir(spark, "ingest_translation_export")
    lines = read_export_lines(spark, root)
    path = f"{out}/raw/product_category_name_translation"
    ingest.load_translation_export(lines, path)
    return _read_table(spark, path, "product_category_name_translation")


def ingest_manifest_exports(
    spark: SparkSession,
    root: str,
    entries: Iterable[tuple[str, str]] = ingest.DEFAULT_MANIFEST,
    out_dir: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Load each manifest entry into its raw table; returns the first entry's table."""
    entries = list(entries)
    out = out_dir or fresh_dir(spark, "ingest_manifest_exports")
    lines = read_export_lines(spark, root)
    ingest.load_manifest(lines, f"{out}/raw", f"{out}/rejects", entries, prefix=prefix)
    table = ingest.table_name(entries[0][1], prefix)
    return _read_table(spark, f"{out}/raw/{table}", table)


def ingest_landing_folder(
    spark: SparkSession, root: str, entries: Iterable[tuple[str, str]] = ingest.DEFAULT_MANIFEST, out_dir: str | None = None
) -> DataFrame:
    """All loads in their fixed order; returns what each landed file delivered, as kept in the load log."""
    out = out_dir or fresh_dir(spark, "ingest_landing_folder")
    return load_landing(read_export_lines(spark, root), f"{out}/raw", f"{out}/rejects", f"{out}/load_log", entries)


def export_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Every export record the tolerant loads skip, with file, line and reason."""
    return ingest.export_rejects(read_export_lines(spark, root))
