"""Streaming jobs end equal to their batch counterparts, across a restart."""

from __future__ import annotations

import shutil
from collections import Counter
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.operators.warehouse import ORDER_COLUMNS
from mercato.plans import ingest as ingest_plans
from mercato.plans import reports
from mercato.plans.layers import Layers
from mercato.sources.raw import raw_schema, read_export_lines, read_raw
from mercato.streaming import logs
from mercato.streaming import orders as so
from mercato.streaming import reviews as sr
from mercato.streaming import sales as ss


def _land(df, base: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` numbered folders in row order; return their paths."""
    seq = df.withColumn("_seq", F.monotonically_increasing_id())
    seq = seq.withColumn("_part", F.ntile(parts).over(Window.orderBy("_seq")))
    paths = []
    for p in range(1, parts + 1):
        path = f"{base}/part{p:03d}"
        seq.where(F.col("_part") == p).drop("_seq", "_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_order_upserts_equal_current_orders_across_restart(spark, odd_dir, tmp_path):
    raw = read_raw(spark, odd_dir, "orders")
    # Arrive in reverse table order so late, older versions come after newer ones.
    raw = raw.withColumn("_i", F.monotonically_increasing_id()).orderBy(F.col("_i").desc()).drop("_i")
    landing = str(tmp_path / "landing")
    _land(raw, landing + "_all", 4)
    for p in (1, 2):
        shutil.copytree(f"{landing}_all/part{p:03d}", f"{landing}/part{p:03d}")
    out = str(tmp_path / "out")

    def stream():
        return spark.readStream.schema(raw_schema("orders")).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")

    so.start_order_upserts(stream(), f"{out}/t", f"{out}/cp", compact_every=2).awaitTermination()
    for p in (3, 4):
        shutil.copytree(f"{landing}_all/part{p:03d}", f"{landing}/part{p:03d}")
    so.start_order_upserts(stream(), f"{out}/t", f"{out}/cp", compact_every=2).awaitTermination()
    got = so.read_current_orders(spark, f"{out}/t")
    assert (tmp_path / "out" / "t.snapshots").is_dir()
    expected = Layers(spark, odd_dir).current_orders.select(*ORDER_COLUMNS)
    assert _rows(got) == _rows(expected)


def test_order_upserts_merge_versions_without_stream_state(spark, tmp_path):
    # Made up for the test: a full version comes before, between and after poorer ones, some of them repeated.
    full = ("o1", "c", "delivered", "2018-01-02 00:00:00", "2018-01-02 01:00:00", None, None, None)
    poor = ("o1", "c", "created", "2018-01-02 00:00:00", None, None, None, None)
    other, nameless = ("o2", *poor[1:]), (None, *full[1:])
    for i, rows in enumerate([[poor, other], [full, full, nameless], [poor], [other, poor]]):
        spark.createDataFrame(rows, raw_schema("orders")).coalesce(1).write.parquet(str(tmp_path / f"landing/f{i}"))
    got = so.run_order_upserts(spark, str(tmp_path / "landing/*"), str(tmp_path / "out"), compact_every=3)
    assert sorted((r.order_id, r.order_status) for r in got.collect()) == [("o1", "delivered"), ("o2", "created")]
    assert not (tmp_path / "out/checkpoints/current_orders/state").exists()


def test_monthly_sales_stream_equals_batch(spark, odd_dir, tmp_path):
    o = str(tmp_path / "orders")
    i = str(tmp_path / "items")
    # Items land before the orders they belong to.
    _land(read_raw(spark, odd_dir, "order_items"), i, 3)
    _land(read_raw(spark, odd_dir, "orders"), o, 5)
    got = ss.run_monthly_sales(spark, f"{o}/*", f"{i}/*", str(tmp_path / "out"))
    assert _rows(got) == _rows(reports.monthly_sales(spark, odd_dir))


def test_review_stream_loads_each_file_once(spark, small_dir, tmp_path):
    lines = read_export_lines(spark, small_dir).where(F.col("file_name").startswith("landing/reviews/"))
    landing = str(tmp_path / "landing")
    lines.coalesce(1).write.parquet(f"{landing}/a")
    out = str(tmp_path / "out")
    first = sr.run_review_loader(spark, f"{landing}/*", out)
    n = first.count()
    # The same file lands again under the same name: nothing changes.
    lines.coalesce(1).write.parquet(f"{landing}/b")
    again = sr.run_review_loader(spark, f"{landing}/*", out)
    assert again.count() == n
    batch = ingest_plans.ingest_review_exports(spark, small_dir, str(tmp_path / "batch"))
    assert _rows(again) == _rows(batch)
    rejects = sr.read_rejects(spark, out)
    assert _rows(rejects) == _rows(ingest_plans.export_reject_report(spark, small_dir).where(F.col("file_name").startswith("landing/reviews/")))


def test_replayed_batches_change_nothing(spark, odd_dir, tmp_path):
    # A micro-batch replayed after a failure (same batch id, same rows) rewrites the same output.
    orders = read_raw(spark, odd_dir, "orders")
    items = read_raw(spark, odd_dir, "order_items")
    tagged = ss.tagged_stream(orders, items).withColumn("_part", F.pmod(F.xxhash64("order_id"), F.lit(3)))
    parts = [tagged.where(F.col("_part") == p).drop("_part") for p in range(3)]
    sink = ss.MonthlySalesSink(str(tmp_path / "m"), compact_every=2)
    sink(parts[0], 0)
    sink(parts[1], 1)
    sink(parts[1], 1)
    sink(parts[2], 2)
    sink(parts[2], 2)
    assert _rows(ss.read_monthly_sales(spark, str(tmp_path / "m"))) == _rows(reports.monthly_sales(spark, odd_dir))

    lines = read_export_lines(spark, odd_dir).where(F.col("file_name").startswith("landing/reviews/"))
    reviews = sr.ReviewFileSink(str(tmp_path / "r"))
    reviews(lines, 0)
    reviews(lines, 0)
    reviews(lines, 1)
    got = sr.read_reviews(spark, str(tmp_path / "r"))
    assert _rows(got) == _rows(ingest_plans.ingest_review_exports(spark, odd_dir, str(tmp_path / "batch")))


def test_review_file_landing_in_parts_loses_no_line(spark, odd_dir, tmp_path):
    lines = read_export_lines(spark, odd_dir).where(F.col("file_name").startswith("landing/reviews/"))
    sink = sr.ReviewFileSink(str(tmp_path / "r"))
    # The later lines come first, without their header.
    sink(lines.where("line_no % 7 > 2"), 0)
    sink(lines.where("line_no % 7 <= 2"), 1)
    sink(lines, 2)
    got = sr.read_reviews(spark, str(tmp_path / "r"))
    assert _rows(got) == _rows(ingest_plans.ingest_review_exports(spark, odd_dir, str(tmp_path / "batch")))


def test_review_file_arriving_again_is_ignored_whole(spark, tmp_path):
    # Made up for the test: a file, and a longer version under the same name in a later and in the same batch.
    header = ",".join(raw_schema("order_reviews").names)
    lines = lambda ids: [("landing/reviews/a.csv", i, line) for i, line in enumerate([header, *(f"{x},o,5,,,c,a" for x in ids)], 1)]
    for name, versions in (("later", [["r1", "r2"], ["x1", "x2", "x3"]]), ("same", [["r1", "r2"], ["x1", "x2", "x3"]])):
        for i, ids in enumerate(versions):
            spark.createDataFrame(lines(ids), "file_name string, line_no long, line string").coalesce(1).write.parquet(str(tmp_path / name / f"f{i}"))
        got = sr.run_review_loader(spark, str(tmp_path / name / "*"), str(tmp_path / f"{name}-out"), files_per_batch=1 if name == "later" else 9)
        assert {r.review_id for r in got.collect()} in ({"r1", "r2"}, {"x1", "x2", "x3"})


def test_monthly_sales_batch_reads_touched_buckets_only(spark, tmp_path):
    orders = spark.createDataFrame([(f"o{i}", "c", "delivered", "2018-01-02 00:00:00", None, None, None, None) for i in range(300)], raw_schema("orders"))
    items = spark.createDataFrame([(f"o{i}", "1", "p", "s", None, "1.50", "0") for i in range(300)], raw_schema("order_items"))
    sink = ss.MonthlySalesSink(str(tmp_path / "m"))
    sink(ss.tagged_stream(orders, items.where("order_id <> 'o7'")), 0)
    assert [tuple(r)[3:] for r in ss.read_monthly_sales(spark, str(tmp_path / "m")).collect()] == [(Decimal("448.50"), 299)]
    shutil.rmtree(tmp_path / "m" / "order_state" / "batch_id=0" / f"key_bucket={other_bucket(spark)}")
    sink(ss.tagged_stream(orders.limit(0), items.where("order_id = 'o7'")), 1)
    assert [tuple(r)[3:] for r in ss.read_monthly_sales(spark, str(tmp_path / "m")).collect()] == [(Decimal("450.00"), 300)]


def other_bucket(spark) -> int:
    """A storage bucket without order o7."""
    own = spark.range(1).select(logs.bucket_of(F.lit("o7"))).first()[0]
    return next(b for b in range(64) if b != own)


def test_small_review_files_share_micro_batches(spark, tmp_path):
    # Made up for the test: thirty exports of one review each.
    header = ",".join(raw_schema("order_reviews").names)
    lines = [(f"landing/reviews/{i}.csv", n, line) for i in range(30) for n, line in ((1, header), (2, f"r{i},o,5,,,c,a"))]
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string").withColumn("part", F.col("file_name"))
    table.repartition("part").write.partitionBy("part").parquet(str(tmp_path / "landing"))
    got = sr.run_review_loader(spark, str(tmp_path / "landing" / "*"), str(tmp_path / "out"))
    assert {r.review_id for r in got.collect()} == {f"r{i}" for i in range(30)}
    assert len(list((tmp_path / "out" / "loaded_files").glob("batch_id=*"))) == 1


def test_large_batch_leaves_versions_of_other_orders_where_they_are(spark):
    rows = spark.range(20000).select(F.concat(F.lit("o"), "id").alias("order_id"))
    arrived = rows.where(F.substring("order_id", 2, 9).cast("int") % 20 == 0)
    found = {r.order_id for r in ss.touching(rows, arrived, arrived.count()).collect()}
    assert {f"o{i}" for i in range(0, 20000, 20)} <= found
    assert len(found) < 6000


def test_monthly_sales_log_holds_arrived_versions_only(spark, tmp_path):
    order = lambda day, status: [("o1", "c", status, f"2018-0{day}-02 00:00:00", None, None, None, None)]
    items = [("o1", str(i), "p", "s", None, "2.00", "0") for i in range(1, 6)]
    sink = ss.MonthlySalesSink(str(tmp_path / "m"), compact_every=2)
    as_orders = lambda rows: spark.createDataFrame(rows, raw_schema("orders"))
    as_items = lambda rows: spark.createDataFrame(rows, raw_schema("order_items"))
    sink(ss.tagged_stream(as_orders(order(3, "shipped")), as_items(items)), 0)
    # A version with a smaller status moves the order to its own month, with all items that came before.
    sink(ss.tagged_stream(as_orders(order(5, "delivered")), as_items([])), 1)
    sink(ss.tagged_stream(as_orders(order(7, "unavailable")), as_items([("o1", "5", "a", "s", None, "1.00", "0")])), 2)
    got = [(r.month, r.revenue, r.orders) for r in ss.read_monthly_sales(spark, str(tmp_path / "m")).collect()]
    assert got == [(5, Decimal("9.00"), 1)]
    log = spark.read.parquet(str(tmp_path / "m" / "order_state"))
    assert sorted(r["count"] for r in log.groupBy("batch_id").count().collect()) == [1, 2, 6]
