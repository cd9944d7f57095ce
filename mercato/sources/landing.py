"""The whole load from landed files to raw tables, with a log of what each file delivered.

Three loads run in a fixed order: review exports (malformed records are set
aside), the category translation (a malformed record fails it) and the
manifest's entries (columns bound by name, an unknown one fails the entry).
Each starts only after the one before has been written and logged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.plans.storage import saved
from mercato.sources import exports, ingest
from mercato.sources.raw import RAW_COLUMNS

LOG_COLUMNS = ("file_name", "table_name", "read_records", "loaded_records", "rejected_records")
LOG_SCHEMA = "file_name string, table_name string, read_records bigint, loaded_records bigint, rejected_records bigint, run_id string, logged_at timestamp"


def file_counts(parsed: DataFrame) -> DataFrame:
    """Records after the header of each file: read, loaded (as wide as the header) and rejected; zeros for a file with a header only."""
    sound = F.col("field_count") == F.col("expected")
    data = exports.with_headers(parsed).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("read_records"), F.count_if(sound).alias("loaded_records"), F.count_if(~sound).alias("rejected_records")
    )
    return parsed.select("file_name").distinct().join(data, "file_name", "left").fillna(0)


def load_landing(
    lines: DataFrame,
    raw_root: str,
    reject_path: str,
    log_path: str,
    entries: Iterable[tuple[str, str]] = ingest.DEFAULT_MANIFEST,
) -> DataFrame:
    """Load every covered file of ``lines`` into ``raw_root/<table>`` and return this run's rows of the load log.

    One row for each file, with the table it went to and its records: a record
    counts once however many lines it spans. The log at ``log_path`` keeps the
    rows of every run (``run_id``, ``logged_at``). A failing load raises
    ``LoadError`` before it writes anything; loads before it stay as they are,
    later ones don't start. Another run appends all rows again.

    Each load parses its files once, into a stored table that its checks, its
    rows, its rejects and its log all read.
    """
    spark, run = lines.sparkSession, uuid.uuid4().hex

    def load(files: Column, table: str, strict: bool = False, known_columns: bool = False) -> None:
        parsed = saved(exports.parsed_records(lines.where(files)), "export-records")
        split = ingest.split_records(parsed, table)
        if strict:
            ingest.require_sound(split)
        if known_columns and (unknown := ingest.unknown_columns(parsed, table)):
            raise ingest.LoadError(f"header columns {unknown} not in {table}")
        written = ingest.load_split(split, f"{raw_root}/{table}", None if strict else reject_path, table)
        log = saved(file_counts(parsed).withColumn("table_name", F.lit(table)), "load-counts")
        counted = log.agg(F.sum("loaded_records").alias("loaded"), F.sum("rejected_records").alias("rejected")).first()
        if (counted.loaded or 0, counted.rejected or 0) != (written["loaded"], written["rejected"]):
            raise ingest.LoadError(f"{table}: wrote {written}, but its files hold {counted}")
        ingest.append_table(log.select(*LOG_COLUMNS, F.lit(run).alias("run_id"), F.current_timestamp().alias("logged_at")), log_path)

    load(exports.file_filter(prefix=ingest.REVIEW_PREFIX), "order_reviews")
    load(F.col("file_name") == ingest.TRANSLATION_FILE, "product_category_name_translation", strict=True)
    for pattern, name in entries:
        table = ingest.table_name(name)
        if table not in RAW_COLUMNS:
            raise ingest.LoadError(f"manifest entry {pattern!r}: unknown table {name!r}")
        load(exports.file_filter(pattern=pattern), table, known_columns=True)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path).where(F.col("run_id") == run).select(*LOG_COLUMNS)
