"""Customers of any period from daily summaries, against exact counts."""

from __future__ import annotations

import datetime as dt

from mercato.plans import reports as r
from mercato.plans.layers import Layers


def test_periods_near_exact_counts(spark, small_dir):
    rows = Layers(spark, small_dir).fact_orders.where("order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL")
    bought = [(x[0].date(), x[1]) for x in rows.select("order_purchase_timestamp", "customer_unique_id").collect()]
    months = {d.replace(day=1) for d, _ in bought}

    def check(found):
        for x in found:
            inside = [c for d, c in bought if x.first_day <= d <= x.last_day]
            assert x.orders == len(inside)
            assert abs(x.approx_customers - len(set(inside))) <= max(1, 0.02 * len(set(inside)))

    spans = r.customers_in_any_period(spark, small_dir).collect()
    assert len({(x.first_day, x.last_day) for x in spans}) == len(spans) == len(months) * (len(months) + 1) // 2
    check(spans)
    day = dt.date
    asked = [(day(2017, 1, 15), day(2018, 3, 2)), (day(2017, 5, 5), day(2017, 5, 5)), (day(2017, 5, 5), day(2017, 5, 5)), (day(1999, 1, 1), day(1999, 12, 31)), (day(2018, 2, 2), day(2018, 1, 1))]
    found = r.customers_in_any_period(spark, small_dir, asked).collect()
    assert {(x.first_day, x.last_day) for x in found} == set(asked) and len(found) == 4
    check(found)
