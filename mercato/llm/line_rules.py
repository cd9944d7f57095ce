"""Quality rules that clean documents line by line before judging them as a whole.

Lines that are menus, notices, shouting or strings of symbols are removed
first. A document is then rejected when it has lost too much of its text, is
too short, or repeats itself. Everything is a column expression over one row,
so nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters between words.
BLANK = r"\x20\x09-\x0D"
SYMBOLS = r"#*$%&|<>"
#: Words in a window that counts as repeated text when it occurs twice; a power of two.
WINDOW = 8
MIN_WORDS, MAX_REPEATED_PCT = 20, 30
#: A document must keep at least this share of the characters in its words.
MIN_KEPT = 0.5
#: Phrases of notices and page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "privacy policy",
    "terms of use",
    "terms of service",
    "accept cookies",
    "enable javascript",
    "copyright ",
    "©",
)


def _count(text: Column, character: str) -> Column:
    """How often an ASCII character occurs. Lengths in bytes are stored with the text, so only the replacement reads it."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character), F.lit("")))


def _symbols(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))


def word_characters(text: Column) -> Column:
    """The number of characters in words."""
    return F.length(text) - reduce(Column.__add__, [_count(text, c) for c in " \t\n\v\f\r"])


def line_passes(line: Column) -> Column:
    """Whether a line reads like text.

    It fails when it looks like navigation (three or more bars), like a notice
    (``BOILERPLATE``), like shouting (six or more exclamation marks, at least
    one for each three blanks), or like symbols strewn between words (more
    than one for each five blanks). A line of 30 blanks or more also needs
    some sentence punctuation.
    """
    blanks = _count(line, " ")
    marks = _count(line, "!")
    symbols = _symbols(line)
    shouting = (marks >= 6) & (marks * 3 >= blanks)
    strewn = (blanks >= 2) & (symbols * 5 > blanks)
    unpunctuated = (blanks >= 30) & ~line.rlike(r"[.!?;:,。！？]")
    notice = _let(F.lower(line), lambda low: reduce(Column.__or__, [low.contains(p) for p in BOILERPLATE]))
    return ~((_count(line, "|") >= 3) | shouting | strewn | unpunctuated | notice)


def repeated_words(words: Column) -> Column:
    """How many of the words lie in a window of ``WINDOW`` words that occurs at least twice, the first included.

    Windows are compared by 64-bit hashes. Only texts that repeat a window
    pay for finding where: equal hashes are neighbours once sorted.
    """
    last = F.size(words) - (WINDOW - 1)

    def joined(hashes: Column, width: int) -> Column:
        """Hashes of windows twice as wide, from the hashes of two windows side by side."""
        wider = _let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + width))))
        return wider if 2 * width == WINDOW else joined(wider, 2 * width)

    # Windows that would reach past the end are cut off.
    hashes = F.slice(joined(words, 1), F.lit(1), F.greatest(last, F.lit(0)))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(rows, k)["h"] == x["h"], F.lit(False))
            twice = F.filter(rows, lambda x, k: same(x, k - 1) | same(x, k + 1))
            return F.array_sort(F.transform(twice, lambda x: x["i"]))

        add = lambda s, i: F.struct(
            (s["n"] + F.least(F.lit(WINDOW), i + WINDOW - s["end"])).alias("n"), (i + WINDOW).alias("end")
        )
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return _let(placed, lambda rows: F.aggregate(repeated(rows), start, add, lambda s: s["n"]))

    count = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(last >= 2, count).otherwise(0)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``clean_text``, the counts behind the rules, ``base_failed`` and ``kept``.

    Columns of these names are replaced. A NULL text has no words and fails;
    so does an empty one. Every row is judged alone: repeated rows get equal
    results. Very long texts cost time in proportion to their length (with a
    sort of their windows if they repeat any).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(whole, "\n")
    words = F.array_remove(F.split(whole, f"[{BLANK}]+"), "")
    clean = F.array_join(F.filter(lines, line_passes), "\n")
    worded = F.filter(lines, lambda line: line.rlike(f"[^{BLANK}]"))
    out = docs.withColumns(
        {
            "clean_text": clean,
            "_words": _let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated"))),
            "word_chars": word_characters(whole).cast("long"),
            "n_symbols": _symbols(whole).cast("long"),
            "n_dup_lines": _let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        }
    )
    out = out.withColumns({"n_words": F.col("_words.n").cast("long"), "n_repeat_words": F.col("_words.repeated").cast("long")})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    left = word_characters(F.col("clean_text"))
    return out.drop("_words").withColumn("base_failed", failed).withColumn("kept", ~failed & (left >= MIN_KEPT * F.col("word_chars")))


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """The rules' counts and verdict for every text of ``documents``."""
    return clean_documents(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
