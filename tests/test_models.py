"""Prediction jobs: trained without held-out orders, and better than chance on them."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from mercato.operators import models as operators
from mercato.operators.models import held_out
from mercato.plans import models
from mercato.plans.layers import Layers


def _auc(scored, score_col, labels):
    data = scored.join(labels, "order_id")
    return BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="label").evaluate(data)


def test_late_delivery_model(spark, small_dir):
    facts = Layers(spark, small_dir).fact_orders
    scored = models.late_delivery_model(spark, small_dir).cache()
    delivered_held = facts.where(F.col("delivery_delay").isNotNull() & held_out("order_id"))
    assert scored.count() == delivered_held.count()
    assert scored.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    labels = facts.select("order_id", (F.col("delivery_delay") > 0).cast("double").alias("label"))
    assert _auc(scored, "late_probability", labels) >= 0.60


def test_low_review_model(spark, small_dir):
    facts = Layers(spark, small_dir).fact_orders
    scored = models.low_review_model(spark, small_dir).cache()
    assert scored.count() == facts.where(F.col("avg_review_score").isNotNull() & held_out("order_id")).count()
    labels = facts.select("order_id", (F.col("avg_review_score") <= 2).cast("double").alias("label"))
    assert _auc(scored, "low_probability", labels) >= 0.65


def test_repeat_purchase_model_scores_held_out_customers(spark, small_dir):
    scored = models.repeat_purchase_model(spark, small_dir)
    rows = scored.collect()
    assert rows and all(0.0 <= r["repeat_probability"] <= 1.0 for r in rows)
    assert all(r["customer_unique_id"][-1] in "012" for r in rows)


@pytest.mark.parametrize("name", ["late_delivery_model", "low_review_model"])
def test_features_are_stored_before_the_fit(spark, monkeypatch, name):
    numbers = {*operators.PURCHASE_NUMERIC, *operators.REVIEW_NUMERIC, "avg_review_score"} - {"delivered", "late_days"}
    texts = {*operators.PURCHASE_CATEGORICAL, *operators.REVIEW_CATEGORICAL}
    features = spark.range(20).select(
        F.col("id").cast("string").alias("order_id"), *[F.lit(1.0).alias(c) for c in sorted(numbers)], *[F.lit("x").alias(c) for c in sorted(texts)]
    )
    monkeypatch.setattr(operators, "fit_and_score", lambda train, test, *rest: train.unionByName(test))
    used = getattr(operators, name)(features)
    assert used.count() == 20 and used.inputFiles()
