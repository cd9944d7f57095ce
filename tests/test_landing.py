"""The whole load with its log, and large files read in blocks. All files but the given exports are made up for the tests."""

from __future__ import annotations

import csv
import io
from collections import defaultdict

import pytest

from mercato.plans.ingest import ingest_landing_folder
from mercato.sources import ingest, landing
from mercato.sources.raw import read_export_files, read_export_lines
from tests.test_exports import lines_of

REVIEW_HEADER = "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp"
FILES = {
    "landing/reviews/a.csv": f'{REVIEW_HEADER}\r\nr1,o1,5,,"two\r\nlines",c,a\r\nr2,short\r\nr1,o1,5,,"two\r\nlines",c,a\r',
    "landing/reviews/header_only.csv": f"{REVIEW_HEADER}\r",
    "landing/category_translation.csv": "product_category_name,product_category_name_english\na,b",
    "landing/sellers/s.csv": "seller_state,seller_id\nSP,s1\nRJ",
    "landing/other/ignored.csv": "x\n1",
}


def test_log_of_every_file(spark, small_dir):
    by_file = defaultdict(dict)
    for r in read_export_lines(spark, small_dir).collect():
        by_file[r.file_name][r.line_no] = r.line
    want = {}
    for name, lines in by_file.items():
        header, *records = csv.reader(io.StringIO("\n".join(lines[i] for i in sorted(lines)), newline=""))
        sound = sum(len(r) == len(header) for r in records)
        want[name] = (len(records), sound, len(records) - sound)
    got = {r.file_name: tuple(r)[2:] for r in ingest_landing_folder(spark, small_dir).collect()}
    assert got == want


def test_runs_append_and_keep_their_log(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("raw", "rejects", "log")]
    for _ in range(2):
        rows = {tuple(r) for r in landing.load_landing(lines_of(spark, FILES), *paths).collect()}
        assert rows == {
            ("landing/reviews/a.csv", "order_reviews", 3, 2, 1),
            ("landing/reviews/header_only.csv", "order_reviews", 0, 0, 0),
            ("landing/category_translation.csv", "product_category_name_translation", 1, 1, 0),
            ("landing/sellers/s.csv", "sellers", 2, 1, 1),
        }
    assert spark.read.parquet(f"{paths[0]}/order_reviews").count() == 4
    assert spark.read.parquet(paths[1]).count() == 4
    assert spark.read.parquet(paths[2]).groupBy("run_id").count().count() == 2


def test_failing_load_stops_later_ones(spark, tmp_path):
    files = FILES | {"landing/category_translation.csv": "product_category_name,product_category_name_english\na,b\nc"}
    with pytest.raises(ingest.LoadError, match="line 3"):
        landing.load_landing(lines_of(spark, files), str(tmp_path / "raw"), str(tmp_path / "rejects"), str(tmp_path / "log"))
    assert [p.name for p in (tmp_path / "raw").iterdir()] == ["order_reviews"]
    assert spark.read.parquet(str(tmp_path / "log")).count() == 2


def test_large_file_read_in_blocks(spark, tmp_path):
    texts = {"a/large.csv": "".join(f"{i},{'x' * (i % 90)}\r\n" for i in range(3000)), "small.csv": "\n\nno last line feed", "one.csv": "\n"}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_export_files(spark, str(tmp_path))
        rows = {(r.file_name, r.line_no, r.line) for r in got.collect()}
        assert got.where("file_name = 'a/large.csv'").count() == 3000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == {(name, i, line) for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n"), 1)}
