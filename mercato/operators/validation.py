"""Validity rules over the layers: how many rows fail each, and which.

All rules of a table are checked in one scan. The scan counts the rows and the
failures as it writes the failing rows, so the two always agree.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from mercato.functions import trim_space
from mercato.operators.staging import ORDER_TIMES


@dataclass(frozen=True)
class Rule:
    """Rows of ``layer`` for which ``fails`` is true break the rule ``name``; ``row`` is what is set aside of them."""

    layer: str
    name: str
    fails: Column
    row: Column


def blank(text: Column) -> Column:
    """NULL or only white space."""
    return F.coalesce(trim_space(text), F.lit("")) == ""


def out_of_order(times: Iterable[Column]) -> Column:
    """A time is before one that is listed earlier; NULLs don't count."""
    pairs = [F.coalesce(later < earlier, F.lit(False)) for earlier, later in combinations(times, 2)]
    return reduce(lambda a, b: a | b, pairs)


def outside(value: Column, low: float, high: float) -> Column:
    return (value < low) | (value > high)


def order_times_rule(field: str) -> Column:
    """Purchase, approval, carrier and customer delivery of the struct ``field`` are out of order."""
    return out_of_order([F.col(f"{field}.{c}") for c in ORDER_TIMES])


def check_rows(df: DataFrame, rules: list[Rule], quarantine: str) -> list[tuple[str, str, int, int]]:
    """Check all ``rules`` on every row of ``df`` and write the failing rows to ``quarantine``, replacing earlier ones.

    Returns ``(layer, rule, checked rows, failed rows)`` for each rule. A rule
    that is NULL for a row doesn't fail. A row that breaks two rules is set
    aside twice: the table has one line for each, with the row as JSON.
    """
    flags = [f"fails_{i}" for i in range(len(rules))]
    rows = df.select(*[F.coalesce(r.fails, F.lit(False)).alias(f) for f, r in zip(flags, rules)], *[r.row.alias(f"row_{i}") for i, r in enumerate(rules)])
    seen = Observation()
    rows = rows.observe(seen, F.count(F.lit(1)).alias("checked"), *[F.count_if(F.col(f)).alias(f) for f in flags])
    as_text = lambda i: F.to_json(f"row_{i}", {"ignoreNullFields": "false"})
    broken = [
        F.when(F.col(f), F.struct(F.lit(r.layer).alias("layer"), F.lit(r.name).alias("rule"), as_text(i).alias("row")))
        for i, (f, r) in enumerate(zip(flags, rules))
    ]
    any_broken = reduce(lambda a, b: a | b, map(F.col, flags))
    failing = rows.where(any_broken).select(F.explode(F.array_compact(F.array(*broken))).alias("x")).select("x.*")
    failing.write.mode("overwrite").parquet(quarantine)
    counts = seen.get
    return [(r.layer, r.name, int(counts["checked"]), int(counts[f])) for f, r in zip(flags, rules)]


def with_missing(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """``facts`` with a flag ``no_<column>`` for each id column: the id is NULL or absent from its dimension.

    Only distinct ids are looked up in the dimensions. What is absent there is
    normally little, so joining it back doesn't move the facts.
    """
    columns = facts.columns
    for column, dimension in dimensions.items():
        ids = facts.select(column).where(F.col(column).isNotNull()).distinct()
        absent = ids.join(dimension.select(column), column, "left_anti").withColumn("_absent", F.lit(True))
        facts = facts.join(absent, column, "left").withColumn(f"no_{column}", F.col(column).isNull() | F.col("_absent").isNotNull()).drop("_absent")
    return facts.select(*columns, *[f"no_{column}" for column in dimensions])
