"""Validity rules against their SQL statement, and the rows set aside."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.operators import validation as v
from mercato.plans import quality as qp
from tests.oracle import check


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_rules_match_sql_and_quarantine(spark, request, scale, tmp_path):
    root = request.getfixturevalue(scale)
    report = qp.validate_layers(spark, root, out_dir=str(tmp_path))
    assert check(report, root, qp.VALIDATE_LAYERS_SQL) == []
    aside = {(r.layer, r.rule): r["count"] for r in spark.read.parquet(str(tmp_path / "quarantine")).groupBy("layer", "rule").count().collect()}
    assert aside == {(r.layer, r.rule): r.failed_rows for r in report.collect() if r.failed_rows}


def test_each_rule_on_made_up_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", 5), (2, "  ", 7), (3, None, None), (3, None, None)], "id int, name string, n int")
    rules = [v.Rule("raw", "name", v.blank(F.col("name")), F.struct("id", "name")), v.Rule("raw", "n", v.outside(F.col("n"), 0, 6), F.struct("*"))]
    assert v.check_rows(rows, rules, str(tmp_path / "q")) == [("raw", "name", 4, 3), ("raw", "n", 4, 1)]
    aside = sorted((r.rule, r.row) for r in spark.read.parquet(str(tmp_path / "q")).collect())
    assert aside == [("n", '{"id":2,"name":"  ","n":7}'), ("name", '{"id":2,"name":"  "}'), *[("name", '{"id":3,"name":null}')] * 2]
