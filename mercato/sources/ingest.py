"""Loads of delimited exports into the raw layer: tolerant, strict and manifest-driven.

* Review exports load tolerantly: a record whose field count differs from
  its header's is skipped and written to the reject table with its file,
  line and reason. The damaged last header name (ending in a carriage
  return) is repaired by cleaning header names before binding.
* The category translation loads strictly: one malformed record fails the
  whole load before anything is written.
* A manifest of (file pattern, table) pairs loads each entry in turn,
  binding columns by header name; an unknown header column fails the entry
  and stops the run.

Values are cut to the raw width (255 characters; the review message is
unbounded) and are neither trimmed nor typed. Loads append, like the
landing copy they replace: loading the same files twice doubles the rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from mercato.sources import exports
from mercato.sources.raw import RAW_COLUMNS, RAW_WIDTH, UNBOUNDED_COLUMNS

REVIEW_PREFIX = "landing/reviews/"
SELLER_PREFIX = "landing/sellers/"
TRANSLATION_FILE = "landing/category_translation.csv"
DEFAULT_MANIFEST = (("landing/sellers/*.csv", "sellers"),)
# Suffix that export file names carry and table names drop.
TABLE_SUFFIX = "_dataset.csv"

REJECT_COLUMNS = ("file_name", "line_no", "field_count", "expected", "reason", "record")


class LoadError(RuntimeError):
    """A strict load or a manifest entry met input it must not accept."""


@dataclass
class Split:
    """Accepted rows of a raw table and the rejected records of the same files."""

    accepted: DataFrame
    rejected: DataFrame


def _truncate(col: str) -> Column:
    c = F.col(col)
    return c if col in UNBOUNDED_COLUMNS else F.substring(c, 1, RAW_WIDTH).alias(col)


def rejects_of(data: DataFrame) -> DataFrame:
    """Reject rows for data records whose field count differs from their header's."""
    bad = data.where(F.col("field_count") != F.col("expected"))
    reason = F.when(F.col("field_count") < F.col("expected"), "too_few_fields").otherwise("too_many_fields")
    return bad.select(
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
        F.col("field_count").cast("int").alias("field_count"),
        F.col("expected").cast("int").alias("expected"),
        reason.alias("reason"),
        "record",
    )


def split_table(lines: DataFrame, table: str, files: Column, mapping: dict[str, str] | None = None, keep: tuple[str, ...] = ()) -> Split:
    """Parse the selected files and split their records into table rows and rejects.

    Columns bind by header name, after the optional explicit ``mapping`` of
    header names to columns. Accepted rows also keep the record columns named
    in ``keep``, such as ``file_name``.
    """
    return split_records(exports.parsed_records(lines.where(files)), table, mapping, keep)


def split_records(parsed: DataFrame, table: str, mapping: dict[str, str] | None = None, keep: tuple[str, ...] = ()) -> Split:
    """``split_table`` of records that are parsed already."""
    data = exports.with_headers(parsed)
    columns = list(RAW_COLUMNS[table])
    good = data.where(F.col("field_count") == F.col("expected"))
    bound = good.select(*keep, *exports.bind_by_header(good, columns, mapping))
    accepted = bound.select(*keep, *[_truncate(c) for c in columns])
    return Split(accepted, rejects_of(data))


def review_exports(lines: DataFrame, mapping: dict[str, str] | None = None, keep: tuple[str, ...] = ()) -> Split:
    """Rows of every review export file and the records skipped on the way."""
    return split_table(lines, "order_reviews", exports.file_filter(prefix=REVIEW_PREFIX), mapping, keep)


def translation_export(lines: DataFrame, file_name: str = TRANSLATION_FILE) -> Split:
    """Rows of the category translation file; ``rejected`` must be empty to load."""
    return split_table(lines, "product_category_name_translation", F.col("file_name") == file_name)


def table_name(name: str, prefix: str = "", suffix: str = TABLE_SUFFIX) -> str:
    """Raw table name of a manifest entry, without the source prefix and file suffix."""
    if prefix and name.startswith(prefix):
        name = name[len(prefix) :]
    if suffix and name.endswith(suffix):
        name = name[: -len(suffix)]
    return name


def export_rejects(lines: DataFrame) -> DataFrame:
    """Every record skipped by the tolerant loads (review and seller exports)."""
    tolerant = exports.file_filter(prefix=REVIEW_PREFIX) | exports.file_filter(prefix=SELLER_PREFIX)
    data = exports.with_headers(exports.parsed_records(lines.where(tolerant)))
    return rejects_of(data)


def unknown_header_columns(lines: DataFrame, files: Column, table: str) -> list[str]:
    """Header names in the selected files that the target table does not have.

    Returns at most a handful of names (header names are per file, not per row).
    """
    return unknown_columns(exports.parsed_records(lines.where(files)), table)


def unknown_columns(parsed: DataFrame, table: str) -> list[str]:
    """``unknown_header_columns`` of records that are parsed already."""
    first = parsed.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    names = (
        parsed.join(first, ["file_name", "line_no"])
        .select(F.explode(F.transform("fields", exports.header_name)).alias("name"))
        .distinct()
        .where(~F.col("name").isin(*RAW_COLUMNS[table]))
        .limit(20)
    )
    return [r["name"] for r in names.collect()]


def append_table(df: DataFrame, path: str | None = None, fmt: str = "parquet", **options: str) -> None:
    """Append rows to the table at ``path``, or to the one that the format's ``options`` name (such as a database table)."""
    df.write.mode("append").format(fmt).options(**options).save(path)


def load_split(split: Split, table_path: str, reject_path: str | None, name: str) -> dict[str, int]:
    """Append accepted rows and rejects, counting both with observed metrics."""
    seen = Observation(f"{name}_loaded")
    append_table(split.accepted.observe(seen, F.count(F.lit(1)).alias("rows")), table_path)
    loaded = int(seen.get["rows"])
    rejected = 0
    if reject_path is not None:
        bad = Observation(f"{name}_rejected")
        append_table(split.rejected.withColumn("table_name", F.lit(name)).observe(bad, F.count(F.lit(1)).alias("rows")), reject_path)
        rejected = int(bad.get["rows"])
    return {"read": loaded + rejected, "loaded": loaded, "rejected": rejected}


def load_review_exports(lines: DataFrame, table_path: str, reject_path: str) -> dict[str, int]:
    """Tolerant load of the review exports: append rows, write rejects, return counts."""
    return load_split(review_exports(lines), table_path, reject_path, "order_reviews")


def require_sound(split: Split) -> None:
    """Raise ``LoadError`` if any record is malformed."""
    for r in split.rejected.limit(1).collect():
        raise LoadError(f"{r['file_name']} line {r['line_no']}: {r['field_count']} fields, header has {r['expected']}")


def load_translation_export(lines: DataFrame, table_path: str, file_name: str = TRANSLATION_FILE) -> dict[str, int]:
    """Strict load of the category translation: any malformed record fails before writing."""
    split = translation_export(lines, file_name)
    require_sound(split)
    return load_split(split, table_path, None, "product_category_name_translation")


def load_manifest(
    lines: DataFrame,
    raw_root: str,
    reject_path: str,
    entries: Iterable[tuple[str, str]] = DEFAULT_MANIFEST,
    prefix: str = "",
    suffix: str = TABLE_SUFFIX,
) -> dict[str, dict[str, int]]:
    """Load each (file pattern, table) entry in turn into ``raw_root/<table>``.

    An entry whose table is unknown or whose header names a column the table
    lacks raises ``LoadError`` and stops the run; entries before it stay loaded.
    """
    counts: dict[str, dict[str, int]] = {}
    for pattern, name in entries:
        table = table_name(name, prefix, suffix)
        if table not in RAW_COLUMNS:
            raise LoadError(f"manifest entry {pattern!r}: unknown table {name!r}")
        files = exports.file_filter(pattern=pattern)
        unknown = unknown_header_columns(lines, files, table)
        if unknown:
            raise LoadError(f"manifest entry {pattern!r}: header columns {unknown} not in {table}")
        split = split_table(lines, table, files)
        counts[table] = load_split(split, f"{raw_root}/{table}", reject_path, table)
    return counts
