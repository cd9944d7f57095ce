"""Delimited export files held as a table of physical lines.

The landing folder is available as rows of (``file_name``, ``line_no``,
``line``), one per physical line without its line feed. This module turns
those lines back into CSV records and fields with DataFrame operations only:

1. A line starts a record when the number of double quotes before it in its
   file is even (it is outside any quoted field). That parity is a running
   total, computed in fixed-size chunks of lines so no task ever holds a
   whole file: a window inside each chunk plus a per-file offset of the
   chunks before it.
2. Every line takes the start line of its record (a running maximum, done the
   same way) and the lines of a record are concatenated in order.
3. Fields are split at commas outside quotes with one regular expression, and
   quoted fields are unquoted (``""`` is one quote). Empty fields are NULL.

A record's CR LF or LF terminator belongs to no field; line breaks inside a
quoted field are kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines per chunk for the running totals; bounds the rows of one window task.
CHUNK_LINES = 65536

# One field after its comma: any run of unquoted text and quoted pieces (""
# escapes a quote; a quote left open reaches to the end of the record).
# Possessive quantifiers keep the matcher from backtracking (and recursing)
# over long quoted texts.
FIELD_PATTERN = r',((?:[^",]++|"(?:[^"]++|"")*+(?:"|$))*+)'


def _quotes(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def _chunked_running(
    df: DataFrame, value: Column, agg: str, out: str, chunk_lines: int
) -> DataFrame:
    """Per file, the running ``agg`` (sum or max) of ``value`` over ``line_no``, inclusive.

    Runs as a window inside each chunk of ``chunk_lines`` lines plus the
    aggregate of all earlier chunks of the file.
    """
    fn = {"sum": F.sum, "max": F.max}[agg]
    df = df.withColumn("_chunk", F.floor((F.col("line_no") - 1) / chunk_lines)).withColumn("_v", value)
    inside = (
        Window.partitionBy("file_name", "_chunk")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local = df.withColumn("_run", fn("_v").over(inside))
    per_chunk = df.groupBy("file_name", "_chunk").agg(fn("_v").alias("_chunk_v"))
    earlier = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select("file_name", "_chunk", fn("_chunk_v").over(earlier).alias("_before"))
    joined = local.join(offsets, ["file_name", "_chunk"])
    if agg == "sum":
        total = F.col("_run") + F.coalesce(F.col("_before"), F.lit(0))
    else:
        total = F.greatest(F.col("_run"), F.col("_before"))
    return joined.withColumn(out, total).drop("_chunk", "_v", "_run", "_before")


def records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """CSV records of every file: ``file_name``, ``line_no`` (its first line) and ``record``.

    ``record`` is the record's text without its line terminator.
    """
    quotes = _quotes(F.col("line"))
    counted = _chunked_running(lines.select("file_name", "line_no", "line"), quotes, "sum", "_q_upto", chunk_lines)
    # Quotes before this line = running total up to and including it, minus its own.
    starts = counted.withColumn("_starts", ((F.col("_q_upto") - quotes) % 2) == 0)
    start_no = F.when(F.col("_starts"), F.col("line_no"))
    grouped = _chunked_running(starts, start_no, "max", "_record", chunk_lines)
    text = (
        grouped.groupBy("file_name", "_record")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
        .select(
            "file_name",
            F.col("_record").alias("line_no"),
            F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("_text"),
        )
    )
    return text.select("file_name", "line_no", F.regexp_replace("_text", r"\r$", "").alias("record"))


def split_fields(record: Column) -> Column:
    """Raw field texts of a record (quotes still on), split at commas outside quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def field_value(raw: Column) -> Column:
    """Unquote a raw field; an empty field, quoted or not, is NULL."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.replace(F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(raw)
    return F.when(value != "", value)


def parsed_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Records with their unquoted ``fields`` and ``field_count``."""
    recs = records(lines, chunk_lines)
    fields = F.transform(split_fields(F.col("record")), field_value)
    return recs.withColumn("fields", fields).withColumn("field_count", F.size("fields"))


def header_name(value: Column) -> Column:
    """A header name as matched to columns: white space and carriage returns removed."""
    return F.regexp_replace(F.coalesce(value, F.lit("")), r"\s", "")


def with_headers(parsed: DataFrame) -> DataFrame:
    """Split parsed records into data records joined to their file's header.

    The header is each file's first record. Adds ``header`` (cleaned names)
    and ``expected`` (the header's field count); header rows are dropped.
    """
    first = parsed.groupBy("file_name").agg(F.min("line_no").alias("_first"))
    headers = (
        parsed.join(first, "file_name")
        .where(F.col("line_no") == F.col("_first"))
        .select(
            "file_name",
            F.col("_first"),
            F.transform("fields", header_name).alias("header"),
            F.col("field_count").alias("expected"),
        )
    )
    return (
        parsed.join(headers, "file_name")
        .where(F.col("line_no") != F.col("_first"))
        .drop("_first")
    )


def bind_by_header(df: DataFrame, columns: list[str], mapping: dict[str, str] | None = None) -> list[Column]:
    """Values of ``columns`` taken from ``fields`` by position of their name in ``header``.

    ``mapping`` renames cleaned header names to target columns first (an
    explicit column mapping); unmapped names bind as they are.
    """
    header = F.col("header")
    if mapping:
        names = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
        header = F.transform(header, lambda h: F.coalesce(F.try_element_at(names, h), h))
    out = []
    for c in columns:
        idx = F.array_position(header, F.lit(c)).cast("int")
        out.append(F.when(idx > 0, F.try_element_at("fields", idx)).alias(c))
    return out


def file_filter(prefix: str | None = None, pattern: str | None = None) -> Column:
    """Select files by a name prefix or a glob-like pattern (``*`` within a path segment)."""
    name = F.col("file_name")
    if pattern is not None:
        regex = "^" + "".join("[^/]*" if ch == "*" else ("\\" + ch if not ch.isalnum() and ch != "/" else ch) for ch in pattern) + "$"
        return name.rlike(regex)
    if prefix is not None:
        return name.startswith(prefix)
    return F.lit(True)
