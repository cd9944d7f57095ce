"""Written layers: reruns replace output, refreshes equal rebuilds, the end-to-end job resumes."""

from __future__ import annotations

import shutil
from collections import Counter

from pyspark.sql import functions as F

from mercato.plans import jobs
from mercato.plans.layers import Layers
from mercato.plans.refresh import refresh_end_to_end, refresh_warehouse
from mercato.sources.raw import RAW_FILES, read_raw, table_path


def _same(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_staging_layer_rerun_gives_same_tables(spark, odd_dir, tmp_path):
    out = str(tmp_path / "stg")
    first = {r["table_name"]: (r["raw_rows"], r["staged_rows"]) for r in jobs.build_staging_layer(spark, odd_dir, out).collect()}
    snap = spark.read.parquet(f"{out}/orders").collect()
    second = {r["table_name"]: (r["raw_rows"], r["staged_rows"]) for r in jobs.build_staging_layer(spark, odd_dir, out).collect()}
    assert first == second and len(first) == 9
    assert all(raw == staged for t, (raw, staged) in first.items() if t != "product_category_name_translation")
    assert Counter(map(tuple, snap)) == Counter(map(tuple, spark.read.parquet(f"{out}/orders").collect()))


def test_warehouse_matches_lazy_layers(spark, odd_dir, tmp_path):
    out = str(tmp_path / "dw")
    counts = {r["table_name"]: r["rows"] for r in jobs.build_warehouse(spark, odd_dir, out).collect()}
    layers = Layers(spark, odd_dir)
    assert counts["fact_orders"] == layers.fact_orders.count()
    assert _same(jobs.read_table(spark, f"{out}/fact_orders"), layers.fact_orders)
    assert _same(jobs.read_table(spark, f"{out}/dim_customer"), layers.customer_locations)


def test_refresh_equals_full_rebuild(spark, odd_dir, tmp_path):
    raw_root = str(tmp_path / "raw")
    batch = {}
    for table, name in RAW_FILES.items():
        df = read_raw(spark, odd_dir, table)
        late = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(3)) == 0
        df.where(~late).write.parquet(table_path(raw_root, name))
        df.where(late).write.parquet(str(tmp_path / "batch" / table))
        batch[table] = spark.read.parquet(str(tmp_path / "batch" / table))
    jobs.write_warehouse(spark, Layers(spark, raw_root), str(tmp_path / "wh"))
    refresh_warehouse(spark, raw_root, batch, str(tmp_path / "wh"), str(tmp_path / "scratch"))
    jobs.write_warehouse(spark, Layers(spark, odd_dir), str(tmp_path / "full"))
    for t in jobs.WAREHOUSE_TABLES:
        assert _same(jobs.read_table(spark, f"{tmp_path}/wh/{t}"), jobs.read_table(spark, f"{tmp_path}/full/{t}")), t


def test_end_to_end_resumes_after_a_stop(spark, small_dir, tmp_path):
    out = str(tmp_path / "e2e")
    first = Counter(map(tuple, refresh_end_to_end(spark, small_dir, out).collect()))
    # Simulate a stop during the warehouse step: the run isn't closed, the step's marker is gone, its output half written.
    shutil.rmtree(f"{out}/runs")
    shutil.rmtree(f"{out}/state/run=0/warehouse")
    shutil.rmtree(f"{out}/warehouse/fact_orders")
    again = Counter(map(tuple, refresh_end_to_end(spark, small_dir, out).collect()))
    assert first == again
    reviews = spark.read.parquet(f"{out}/raw/mkt_order_reviews.parquet")
    assert reviews.where(F.col("load") == "exports0").count() > 0
