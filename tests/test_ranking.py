"""Distributed running totals and rankings equal their single-window answers."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.operators.common import running_total
from mercato.plans import reports


def test_running_total_equals_window(spark):
    rnd = random.Random(3)
    rows = [(f"k{i:04d}", rnd.choice([0, 1, 2, 5, 5, 5, 100])) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v long")
    order = [F.col("v").desc(), F.col("k").asc()]
    ours = running_total(df, order, "v", "cum", position="pos", buckets=7)
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    plain = df.select("k", F.sum("v").over(w).alias("cum"), F.row_number().over(Window.orderBy(*order)).alias("pos"))
    assert sorted(ours.select("k", "cum", "pos").collect()) == sorted(plain.collect())


def test_positions_are_complete_without_exchange_reuse(spark):
    n = 1_000_000
    df = spark.range(n).select((F.xxhash64("id") % 1000).alias("v"), "id", F.col("id").cast("string").alias("more"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ours = running_total(df, [F.col("v"), F.col("id")], F.lit(1), "cum", position="pos", buckets=9)
        got = ours.agg(F.count_distinct("pos"), F.min("pos"), F.max("pos"), F.max("cum"), F.max("more")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got)[:4] == (n, 1, n, n)


def test_reports_do_not_depend_on_partitions_or_zone(spark, small_dir):
    def snapshot():
        out = {}
        for name in ("rfm_segments", "pareto_contribution", "order_volume_by_period", "purchase_timing"):
            out[name] = sorted(map(tuple, getattr(reports, name)(spark, small_dir).collect()), key=str)
        return out

    before = snapshot()
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert snapshot() == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
