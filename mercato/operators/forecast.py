"""Forecasts of monthly demand per category: a line for each category's trend, and a season that all share.

Units are first reduced to one row per category and month. Everything after
that is small (categories times months) and stays in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.common import scalar
from mercato.operators.sales import item_categories
from mercato.plans.storage import saved

#: Months to forecast, the last of them being the month of the latest sale.
HELD_OUT = 3
#: A month's season counts as if so many average months without any season had been seen too.
CALM_MONTHS = 3


def _month_of(date_key: Column) -> Column:
    """Months since year 0 of a yyyyMMdd number."""
    return (F.floor(date_key / 10000) * 12 + F.floor(date_key / 100) % 100 - 1).cast("int")


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def _days(month: Column) -> Column:
    return F.dayofmonth(F.last_day(_first_day(month)))


def _line() -> list[Column]:
    """``base`` and ``slope`` of the line through ``rate`` over ``month``; level where there is one month only."""
    slope = F.coalesce(F.regr_slope("rate", "month"), F.lit(0.0))
    return [(F.avg("rate") - slope * F.avg("month")).alias("base"), slope.alias("slope")]


def monthly_units(fact_items: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per category and month (``product_category_name``, ``month``, ``units``)."""
    sold = item_categories(fact_items, products).where(F.col("date_key").isNotNull())
    return sold.groupBy("product_category_name", _month_of(F.col("date_key")).alias("month")).agg(F.count(F.lit(1)).alias("units"))


def forecast_months(units: DataFrame, first: Column, months: int, calm: float = CALM_MONTHS) -> DataFrame:
    """Forecast ``months`` months from ``first`` on for each category of ``units`` sold before ``first``.

    Units per day are set against time. The line through all categories' sum
    shows how far each calendar month stands above or below it: its season,
    drawn towards 1 by ``calm`` months. A category's own line, through its
    units without the season (months without a sale are zeros), then gives its
    forecast, at least 0.
    """
    known = units.where(F.col("month") < first)
    span = F.explode(F.sequence(scalar(known, F.min("month")), scalar(known, F.max("month")))).alias("month")
    grid = known.select("product_category_name").distinct().select("product_category_name", span)
    grid = saved(grid.join(known, ["product_category_name", "month"], "left").fillna(0, ["units"]), "category-months")
    grid = grid.withColumn("days", _days(F.col("month"))).withColumn("of_year", F.col("month") % 12)

    total = grid.groupBy("month", "days", "of_year").agg(F.sum("units").alias("units")).withColumn("rate", F.col("units") / F.col("days"))
    base, slope = (scalar(total, value) for value in _line())
    usual, calmed = (base + slope * F.col("month")) * F.col("days"), calm * scalar(total, F.avg("units"))
    season = total.groupBy("of_year").agg(((F.sum("units") + calmed) / F.greatest(F.sum(usual) + calmed, F.lit(1e-9))).alias("season"))
    with_season = lambda df: df.join(season, "of_year", "left").fillna(1.0, ["season"])

    rates = with_season(grid).withColumn("rate", F.col("units") / (F.col("days") * F.greatest("season", F.lit(0.05))))
    trends = rates.groupBy("product_category_name").agg(*_line())
    ahead = F.explode(F.sequence(first.cast("int"), (first + (months - 1)).cast("int"))).alias("month")
    ahead = with_season(trends.select("*", ahead).withColumn("of_year", F.col("month") % 12))
    rate = F.greatest(F.col("base") + F.col("slope") * F.col("month"), F.lit(0.0))
    return ahead.select(
        _first_day(F.col("month")).alias("month_start"), "product_category_name", (rate * F.col("season") * _days(F.col("month"))).alias("predicted_items")
    )


def category_demand_forecast(fact_items: DataFrame, products: DataFrame, held_out: int = HELD_OUT) -> DataFrame:
    """Units that each category sells in the last ``held_out`` months, told from the months before them only."""
    units = saved(monthly_units(fact_items, products), "monthly-units")
    return forecast_months(units, scalar(units, F.max("month")) - (held_out - 1), held_out)
