"""Every report runs on empty raw tables and returns no rows or zero counts."""

from __future__ import annotations

import inspect

import pytest

from mercato.plans import ingest, quality, reports, tables
from mercato.sources.raw import EXPORT_LINES_FILE, RAW_FILES, raw_schema, table_path

FUNCTIONS = [
    fn
    for mod in (tables, reports, quality)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__ and not name.startswith("_")
] + [ingest.export_reject_report, ingest.ingest_landing_folder]


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for table, name in RAW_FILES.items():
        spark.createDataFrame([], raw_schema(table)).write.parquet(table_path(str(root), name))
    spark.createDataFrame([], "file_name string, line_no long, line string").write.parquet(
        table_path(str(root), EXPORT_LINES_FILE)
    )
    return str(root)


@pytest.mark.parametrize("fn", FUNCTIONS, ids=[f.__name__ for f in FUNCTIONS])
def test_report_on_empty_tables(spark, empty_root, fn):
    rows = fn(spark, empty_root).collect()
    for row in rows:
        for field in ("orders", "customers", "items", "raw_values", "child_rows", "delivered_orders"):
            if field in row.asDict() and row[field] is not None:
                assert row[field] == 0
