"""A five-order warehouse small enough to check by hand, built from raw rows in the test."""

from __future__ import annotations

from decimal import Decimal

import pytest

from mercato.operators import baskets, customers, products, reviews, sales, sellers
from mercato.operators import staging as stg
from mercato.operators import warehouse as dw
from mercato.sources.raw import raw_schema

# Invented marketplace rows: five orders of four people.
ORDERS = [
    ("o1", "c1", "delivered", "2017-01-10 23:59:00", "2017-01-11 00:00:00", "2017-01-11 00:00:30", "2017-01-11 00:01:00", "2017-01-20 00:00:00"),
    ("o2", "c2", "delivered", "2017-02-05 10:00:00", None, None, "2017-02-20 18:00:00", "2017-02-15 00:00:00"),
    ("o3", "c3", "delivered", "2017-02-07 09:00:00", None, None, "2017-02-26 08:00:00", "2017-02-20 00:00:00"),
    ("o4", "c4", "shipped", "2017-04-01 12:00:00", None, None, None, "2017-04-15 00:00:00"),
    ("o5", "c5", "canceled", "2017-04-02 12:00:00", None, None, None, "2017-04-16 00:00:00"),
    # an older, less complete version of o2 and an exact repeat of o3
    ("o2", "c2", "shipped", "2017-02-05 10:00:00", None, None, None, "2017-02-15 00:00:00"),
    ("o3", "c3", "delivered", "2017-02-07 09:00:00", None, None, "2017-02-26 08:00:00", "2017-02-20 00:00:00"),
]
ITEMS = [
    ("o1", "1", "p1", "s1", "2017-01-12 00:00:00", "10.00", "1.00"),
    ("o1", "2", "p1", "s1", "2017-01-12 00:00:00", "10.00", "1.00"),
    ("o1", "3", "p2", "s2", "2017-01-12 00:00:00", "30.00", "3.00"),
    ("o2", "1", "p1", "s1", "2017-02-06 00:00:00", "10.00", "1.00"),
    ("o2", "2", "p2", "s2", "2017-02-06 00:00:00", "30.00", "3.00"),
    ("o3", "1", "p3", "s2", "2017-02-08 00:00:00", "60.00", "6.00"),
    ("o4", "1", "p3", "s2", "2017-04-02 00:00:00", "50.00", "5.00"),
    ("o4", "1", "p3", "s2", "2017-04-02 00:00:00", "50.00", "5.00"),
    ("o9", "1", "p3", "s2", "2017-04-02 00:00:00", "50.00", "5.00"),
]
REVIEWS = [
    ("r1", "o1", "5", None, None, "2017-01-12 00:00:00", "2017-01-13 00:00:00\r"),
    ("r2", "o1", "4", None, None, "2017-01-12 00:00:00", "2017-01-13 00:00:00"),
    ("r2", "o1", "4", None, None, "2017-01-12 00:00:00", "2017-01-13 00:00:00"),
    ("r3", "o2", "3", "t", "ok, \"fine\"\r\nthanks", "2017-02-21 00:00:00", None),
    ("r4", "o4", "1", None, None, "2017-04-20 00:00:00", "​2017-04-21 00:00:00"),
]
CUSTOMERS = [
    ("c1", "u1", "01037", "sao paulo", "SP"),
    ("c2", "u1", "01037", "sao paulo", "sp"),
    ("c3", "u2", "20000", "rio de janeiro", " RJ "),
    ("c4", "u3", "30000", "belo horizonte", "MG"),
]


@pytest.fixture(scope="module")
def wh(spark):
    o = stg.stage_orders(spark.createDataFrame(ORDERS, raw_schema("orders")))
    i = stg.stage_order_items(spark.createDataFrame(ITEMS, raw_schema("order_items")))
    r = stg.stage_order_reviews(spark.createDataFrame(REVIEWS, raw_schema("order_reviews")))
    c = dw.dim_customer(stg.stage_customers(spark.createDataFrame(CUSTOMERS, raw_schema("customers"))))
    current = dw.current_orders(o)
    items = dw.fact_order_items(i, current)
    orders = dw.fact_orders(current, items, r, c)
    return {"current": current, "items": items, "orders": orders, "customers": c, "calendar": dw.dim_date(spark)}


def test_order_fact(wh):
    rows = {r["order_id"]: r for r in wh["orders"].collect()}
    assert sorted(rows) == ["o1", "o2", "o3", "o4"]
    o1, o2, o3, o4 = rows["o1"], rows["o2"], rows["o3"], rows["o4"]
    assert (o1["total_order_value"], o1["total_freight"], o1["total_items"]) == (Decimal("50.00"), Decimal("5.00"), 3)
    assert (o1["delivery_days"], o1["delivery_delay"], o1["avg_review_score"]) == (1, -9, 4.5)
    assert (o2["order_status"], o2["delivery_days"], o2["delivery_delay"], o2["avg_review_score"]) == ("delivered", 15, 5, 3.0)
    assert (o3["delivery_days"], o3["delivery_delay"], o3["avg_review_score"]) == (19, 6, None)
    assert (o4["total_items"], o4["delivery_days"], o4["avg_review_score"]) == (1, None, 1.0)
    assert o2["customer_unique_id"] == "u1" and o4["date_key"] == 20170401


def test_item_fact_drops_unknown_orders_and_repeats(wh):
    keys = sorted((r["order_id"], r["order_item_id"]) for r in wh["items"].collect())
    assert keys == [("o1", 1), ("o1", 2), ("o1", 3), ("o2", 1), ("o2", 2), ("o3", 1), ("o4", 1)]


def test_sales_and_growth(wh):
    monthly = sales.monthly_sales(wh["orders"], wh["calendar"])
    got = {(r["year"], r["month"]): (r["revenue"], r["orders"], r["month_name"]) for r in monthly.collect()}
    assert got == {
        (2017, 1): (Decimal("50.00"), 1, "January"),
        (2017, 2): (Decimal("100.00"), 2, "February"),
        (2017, 4): (Decimal("50.00"), 1, "April"),
    }
    growth = {(r["year"], r["month"]): r["growth_pct"] for r in sales.monthly_growth(monthly).collect()}
    assert growth == {(2017, 1): None, (2017, 2): 100.0, (2017, 4): None}


def test_basket_pareto_and_sellers(spark, wh):
    pairs = [(r["product_a"], r["product_b"], r["orders"]) for r in baskets.market_basket_pairs(wh["items"]).collect()]
    assert pairs == [("p1", "p2", 2)]
    par = {r["group_key"]: (r["rank"], round(r["cumulative_pct"], 6)) for r in products.pareto_contribution(wh["items"], wh["items"].select("product_id"), "product_id").collect()}
    assert par == {"p3": (1, 55.0), "p2": (2, 85.0), "p1": (3, 100.0)}
    worst = {r["seller_id"]: r["avg_delay"] for r in sellers.worst_delivery_sellers(wh["items"], wh["orders"]).collect()}
    assert worst["s1"] == pytest.approx(-2.0) and worst["s2"] == pytest.approx(2 / 3)


def test_people_who_moved_and_cube_totals(spark, wh):
    from pyspark.sql import functions as F

    assert customers.customer_state_migration(wh["orders"], wh["customers"]).count() == 0
    moved = wh["customers"].withColumn("customer_state", F.when(F.col("customer_id") == "c2", "Bahia").otherwise(F.col("customer_state")))
    got = sorted((r[0], r[2]) for r in customers.customer_state_migration(wh["orders"], moved).collect())
    assert got == [("u1", 1), ("u1", 1)]
    cube = sales.sales_cube(wh["items"], spark.createDataFrame([], "product_id string, product_category_name string"), wh["customers"])
    rows = cube.collect()
    total = next(r for r in rows if r["level"] == "total")
    assert total[4:] == (7, Decimal("200.00"), 4, 3)
    assert {r["level"] for r in rows} >= {"month_start", "customer_state,product_category_name"}
    for level in {r["level"] for r in rows}:
        assert sum(r["items"] for r in rows if r["level"] == level) == 7


def test_review_words(spark):
    # Invented reviews: a repeated row, one without a score, accents, digits between letters.
    rows = [
        ("r1", "o1", "5", "Ótimo", "ótimo OTIMO produto2bom", None, None),
        ("r1", "o1", "5", "Ótimo", "ótimo OTIMO produto2bom", None, None),
        ("r2", "o2", "2", None, "produto ruim\n😀", None, None),
        ("r3", "o3", None, "ruim", None, None, None),
        ("r4", "o4", "1", None, None, None, None),
    ]
    words = reviews.review_word_scores(stg.stage_order_reviews(spark.createDataFrame(rows, raw_schema("order_reviews"))))
    assert {r[0]: r[1:] for r in words.collect()} == {"otimo": (1, 5.0, 0.0), "produto": (2, 3.5, 50.0), "bom": (1, 5.0, 0.0), "ruim": (1, 2.0, 100.0)}
