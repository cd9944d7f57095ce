"""Text-to-type conversion rules used by the staging layer.

Every raw column lands as text. Staging converts it with one of four rules,
all written as built-in column expressions so they stay inside whole-stage
code generation and never raise: a value that does not convert becomes NULL
and the row is kept.

* time rule: strip control and format characters (carriage returns, U+200B),
  trim, then accept ``yyyy-MM-dd HH:mm:ss`` (space or ``T``) or ``yyyy-MM-dd``
  alone as midnight, if it is a real calendar time.
* money rule: an optional minus, digits and an optional dot with digits,
  rounded half up to cents.
* count rule: the same decimal shape rounded half up to a whole number of a
  given width; too wide is NULL.
* coordinate rule: the same decimal shape rounded half up to six places as
  ``decimal(9,6)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control (Cc) and format (Cf) characters: CR, LF, tab, U+200B, U+FEFF, ...
INVISIBLE_CHARS = r"[\p{Cc}\p{Cf}]"
# White space at either end, Unicode separators (such as U+00A0) included.
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
# A plain decimal number (optional minus, digits, optional dot and digits)
# between optional white space; group 1 is the number.
DECIMAL_TEXT = r"^[\s\p{Z}]*(-?[0-9]+(?:\.[0-9]+)?)[\s\p{Z}]*$"
# A calendar date, optionally followed by a time of day after a space or T,
# between optional white space; group 1 is the date and time.
TIME_TEXT = r"^[\s\p{Z}]*([0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?)[\s\p{Z}]*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_space(col: Column | str) -> Column:
    """Trim white space, including no-break and other Unicode spaces, from both ends."""
    return F.regexp_replace(_c(col), EDGE_SPACE, "")


def strip_invisible(col: Column | str) -> Column:
    """Remove control and format characters, then trim white space."""
    return trim_space(F.regexp_replace(_c(col), INVISIBLE_CHARS, ""))


def to_time(col: Column | str) -> Column:
    """Time rule: scrubbed ISO text to ``timestamp_ntz``; anything else NULL.

    The cast to ``timestamp_ntz`` reads the wall-clock time as written, so the
    session time zone never shifts a value.
    """
    shaped = F.regexp_extract(F.regexp_replace(_c(col), INVISIBLE_CHARS, ""), TIME_TEXT, 1)
    return F.when(shaped != "", shaped.try_cast("timestamp_ntz"))


def to_date(col: Column | str) -> Column:
    """The date part of a value accepted by the time rule."""
    return to_time(col).cast("date")


def _decimal(col: Column | str, precision: int, scale: int) -> Column:
    number = F.regexp_extract(_c(col), DECIMAL_TEXT, 1)
    return F.when(number != "", number.try_cast(f"decimal({precision},{scale})"))


def to_money(col: Column | str) -> Column:
    """Money rule: decimal text rounded half up to two places, ``decimal(18,2)``."""
    return _decimal(col, 18, 2)


def to_count(col: Column | str, digits: int = 3) -> Column:
    """Count rule: decimal text rounded half up to ``decimal(digits,0)``."""
    return _decimal(col, digits, 0)


def to_coordinate(col: Column | str) -> Column:
    """Coordinate rule: decimal text rounded half up to ``decimal(9,6)``."""
    return _decimal(col, 9, 6)


def date_key(ts: Column | str) -> Column:
    """``yyyyMMdd`` of a timestamp's date as an int; NULL for NULL."""
    if isinstance(ts, str):
        return F.expr(f"CAST(year(`{ts}`) * 10000 + month(`{ts}`) * 100 + day(`{ts}`) AS INT)")
    d = ts.cast("date")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
