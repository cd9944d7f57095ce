"""Data-quality reports agree with their DuckDB statements over the same raw tables."""

from __future__ import annotations

import pytest

from mercato.plans import quality as qp
from tests.oracle import check

CASES = [
    ("clean_city_audit", qp.clean_city_audit, qp.CLEAN_CITY_AUDIT_SQL),
    ("type_conversion_audit", qp.type_conversion_audit, qp.TYPE_CONVERSION_AUDIT_SQL),
    ("duplicate_key_report", qp.duplicate_key_report, qp.DUPLICATE_KEY_REPORT_SQL),
    ("orphan_reference_report", qp.orphan_reference_report, qp.ORPHAN_REFERENCE_REPORT_SQL),
    ("missing_category_translations", qp.missing_category_translations, qp.MISSING_CATEGORY_TRANSLATIONS_SQL),
]


@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_quality_matches_sql(spark, request, scale, name, report, sql):
    root = request.getfixturevalue(scale)
    assert check(report(spark, root), root, sql, rel=1e-6) == []


def test_layer_reconciliation_all_match(spark, odd_dir):
    rows = {r["check_name"]: r for r in qp.layer_reconciliation(spark, odd_dir).collect()}
    assert len(rows) == 12
    assert all(r["matches"] for r in rows.values()), [r for r in rows.values() if not r["matches"]]


def test_layer_reconciliation_matches_sql(spark, odd_dir):
    assert check(qp.layer_reconciliation(spark, odd_dir), odd_dir, qp.LAYER_RECONCILIATION_SQL) == []


def test_job_reports_match_sql(spark, odd_dir, tmp_path):
    from mercato.plans import jobs

    assert check(jobs.build_staging_layer(spark, odd_dir, str(tmp_path / "s")), odd_dir, jobs.STAGING_COUNTS_SQL) == []
    assert check(jobs.build_warehouse(spark, odd_dir, str(tmp_path / "w")), odd_dir, jobs.WAREHOUSE_COUNTS_SQL) == []
