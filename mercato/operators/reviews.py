"""What customers write in their reviews, and how soon they are answered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.common import group_medians, pct
from mercato.plans.storage import saved

ACCENTED, PLAIN = "áàâãäéèêëíìîïóòôõöúùûüçñ", "aaaaaeeeeiiiiooooouuuucn"


def review_word_scores(staged_reviews: DataFrame, low: int = 2) -> DataFrame:
    """Reviews, mean score and share of scores up to ``low`` for every word of titles and messages.

    A word is a longest run of letters, compared without case and accents,
    and counts once per review. Repeated rows and reviews without a score
    count for nothing.
    """
    reviews = staged_reviews.where(F.col("review_score").isNotNull()).distinct()
    text = F.translate(F.lower(F.concat_ws("\n", "review_comment_title", "review_comment_message")), ACCENTED, PLAIN)
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), F.lit(1)))
    words = reviews.select("review_score", F.explode(found).alias("word"))
    scores = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("review_score").cast("double")).alias("avg_score"),
        F.count_if(F.col("review_score") <= low).alias("low"),
    )
    return scores.select("word", "reviews", "avg_score", pct("low", "reviews").alias("low_pct"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, both without a time zone, so none shifts them."""
    of_day = lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    days = F.datediff(end.cast("date"), start.cast("date")).cast("long")
    return days * 86400 + of_day(end) - of_day(start)


def seller_response_times(staged_reviews: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Reviews per seller and month of creation, and the mean and median hours until they were answered.

    Rows equal in order, review and both times count once. A review counts for
    every seller of its order. Response times are counted by their seconds
    first, so a seller with a large share of all reviews comes down to distinct
    values before anything is sorted.
    """
    created, answered = F.col("review_creation_date"), F.col("review_answer_timestamp")
    reviews = staged_reviews.where(created.isNotNull()).select("order_id", "review_id", created, answered).distinct()
    sellers = fact_items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    keys = ["seller_id", "month_start"]
    times = reviews.join(sellers, "order_id").select(
        "seller_id", F.trunc(created.cast("date"), "month").alias("month_start"), seconds_between(created, answered).alias("seconds")
    )
    counted = saved(times.groupBy(*keys, "seconds").agg(F.count(F.lit(1)).alias("n")), "response-times")
    known = F.when(F.col("seconds").isNotNull(), F.col("n"))
    totals = counted.groupBy(*keys).agg(
        F.sum("n").alias("reviews"), F.coalesce(F.sum(known), F.lit(0)).alias("answered_reviews"), F.sum(F.col("seconds") * F.col("n")).alias("seconds")
    )
    hours = lambda seconds: F.try_divide(seconds.cast("double"), F.lit(3600.0))
    return totals.join(group_medians(counted, keys, "seconds", "n"), keys, "left").select(
        *keys, "reviews", "answered_reviews", hours(F.try_divide(F.col("seconds"), F.col("answered_reviews"))).alias("avg_hours"), hours(F.col("median")).alias("median_hours")
    )
