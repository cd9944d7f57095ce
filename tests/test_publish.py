"""Reports published from a stored warehouse equal the reports over the raw tables."""

from __future__ import annotations

import pytest

from mercato.plans import reports
from mercato.plans.layers import StoredWarehouse
from mercato.plans.publish import PUBLISHED, publish_business_reports

COMPARED = (reports.monthly_sales, reports.rfm_segments, reports.pareto_contribution, reports.customers_by_location, reports.worst_delivery_sellers)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_published_reports(spark, odd_dir, tmp_path):
    counts = {r["report_name"]: r["rows"] for r in publish_business_reports(spark, odd_dir, str(tmp_path)).collect()}
    assert list(counts) == [r.__name__ for r in PUBLISHED]
    for report in COMPARED:
        table = spark.read.parquet(f"{tmp_path}/reports/{report.__name__}")
        assert table.count() == counts[report.__name__]
        assert _rows(table) == _rows(report(spark, odd_dir)), report.__name__
    stored = StoredWarehouse(spark, f"{tmp_path}/warehouse")
    files = reports.monthly_sales(spark, stored).inputFiles()
    assert files and all(str(tmp_path) in f for f in files)
    with pytest.raises(AttributeError):
        reports.payment_type_mix(spark, stored)
