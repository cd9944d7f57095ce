"""Response times, nearest sellers and demand forecasts."""

from __future__ import annotations

import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from mercato.operators import forecast
from mercato.operators.common import group_medians
from mercato.operators.nearest import cubes_around, nearest_sellers
from mercato.operators.sellers import great_circle_km
from mercato.plans import reports as r
from mercato.plans.layers import Layers
from tests.oracle import check


@pytest.mark.parametrize("report,sql", [(r.seller_response_times, r.SELLER_RESPONSE_TIMES_SQL), (r.nearest_seller_savings, r.NEAREST_SELLER_SAVINGS_SQL)])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_reports_match_sql(spark, request, scale, report, sql):
    root = request.getfixturevalue(scale)
    assert check(report(spark, root), root, sql, rel=1e-6) == []


def test_medians_of_groups(spark):
    pick = random.Random(4)
    groups = {g: [pick.choice([-9000, -1, 0, 3, 4095, 4096, pick.randint(-(10**6), 10**6)]) for _ in range(g)] for g in range(1, 60)}
    rows = spark.createDataFrame([(g, x) for g, values in groups.items() for x in values] + [(1, None), (99, None)], "g int, x long")
    counted = rows.groupBy("g", "x").agg(F.count(F.lit(1)).alias("n"))
    assert {m.g: m.median for m in group_medians(counted, ["g"], "x", "n").collect()} == {g: median(values) for g, values in groups.items()}


def test_nearest_seller_anywhere_on_the_globe(spark):
    pick = random.Random(8)
    point = lambda: (pick.uniform(-90, 90), pick.choice([-180.0, 179.9, pick.uniform(-180, 180)]))
    near = lambda p: (p[0] + pick.uniform(-0.2, 0.2), p[1] + pick.uniform(-0.2, 0.2))
    sellers = [point() for _ in range(40)]
    sellers += [near(s) for s in sellers]
    rows = []
    for i in range(400):
        s = pick.randrange(80)
        rows.append((f"p{i % 2}", f"s{s}", *sellers[s], f"b{i}", *(near(sellers[s]) if i % 3 else point())))
    names = "product_id string, seller_key string, seller_lat double, seller_lng double, buyer_key string, buyer_lat double, buyer_lng double"
    distance = great_circle_km(F.col("seller_lat"), F.col("seller_lng"), F.col("buyer_lat"), F.col("buyer_lng"))
    shipments = spark.createDataFrame(rows, names).withColumn("distance_km", distance)
    offers = shipments.select("product_id", "seller_lat", "seller_lng").distinct()
    places = shipments.select("product_id", "buyer_key", "buyer_lat", "buyer_lng")
    want = places.join(offers, "product_id").groupBy("product_id", "buyer_key").agg(F.min(distance))
    assert {tuple(x) for x in nearest_sellers(shipments).collect()} == {tuple(x) for x in want.collect()}


def test_forecast_beats_last_month_and_sees_no_later_sales(spark, small_dir):
    w = Layers(spark, small_dir)
    units = forecast.monthly_units(w.fact_order_items, w.dim_product).toPandas()
    last = units.month.max()
    got = {(x.month_start.year * 12 + x.month_start.month - 1, x.product_category_name): x.predicted_items for x in r.category_demand_forecast(spark, small_dir).collect()}
    sold = {(x.month, x.product_category_name): x.units for x in units.itertuples()}
    known = {c for m, c in sold if m < last - 2}
    assert set(got) == {(m, c) for m in range(last - 2, last + 1) for c in known} and min(got.values()) >= 0
    error = sum(abs(n - sold.get(k, 0)) for k, n in got.items())
    repeated = sum(abs(sold.get((last - 3, c), 0) - sold.get((m, c), 0)) for m, c in got)
    assert error <= 0.9 * repeated
    # Other sales in the forecast months change nothing.
    changed = spark.createDataFrame(units).withColumn("units", F.when(F.col("month") > last - 3, 7 * F.col("units") + 5).otherwise(F.col("units")))
    again = forecast.forecast_months(changed, F.lit(int(last) - 2), 3).collect()
    assert {(x.month_start.year * 12 + x.month_start.month - 1, x.product_category_name): pytest.approx(x.predicted_items) for x in again} == got


def test_forecast_of_one_month_repeats_its_rate(spark):
    units = spark.createDataFrame([("a", 24000, 31), ("b", 24000, 62), ("a", 24001, 9)], "product_category_name string, month int, units long")
    got = {(str(x.month_start), x.product_category_name): round(x.predicted_items, 6) for x in forecast.forecast_months(units, F.lit(24001), 2).collect()}
    assert got == {("2000-02-01", "a"): 29, ("2000-02-01", "b"): 58, ("2000-03-01", "a"): 31, ("2000-03-01", "b"): 62}


def test_few_cubes_are_searched_for_each_buyer(spark):
    rows = [(i, float(i % 170 - 85), float(i * 7 % 360 - 180), float(i % 40) ** 2.6) for i in range(800)]
    found = cubes_around(spark.createDataFrame(rows, "buyer_key int, buyer_lat double, buyer_lng double, known_km double"))
    counts = [r["count"] for r in found.groupBy("buyer_key").count().collect()]
    assert len(counts) == 800 and max(counts) <= 8
