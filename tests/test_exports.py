"""Export files held as line tables: records, fields, tolerant, strict and manifest loads."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from mercato.sources import exports, ingest
from mercato.sources.raw import read_export_lines

LINE_SCHEMA = "file_name string, line_no long, line string"


def lines_of(spark, files: dict[str, str]):
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def python_records(text: str):
    """Reference parse with the csv module: the fields of each record."""
    out = []
    reader = csv.reader(io.StringIO(text, newline=""))
    for fields in reader:
        out.append([f if f != "" else None for f in fields])
    return out


def test_records_match_python_csv(spark, small_dir):
    lines = read_export_lines(spark, small_dir)
    parsed = exports.parsed_records(lines, chunk_lines=7).collect()
    by_file: dict[str, list] = {}
    for r in sorted(parsed, key=lambda r: (r["file_name"], r["line_no"])):
        by_file.setdefault(r["file_name"], []).append([None if v is None else v for v in r["fields"]])
    raw = lines.orderBy("file_name", "line_no").collect()
    texts: dict[str, list[str]] = {}
    for r in raw:
        texts.setdefault(r["file_name"], []).append(r["line"])
    assert set(by_file) == set(texts)
    for name, ls in texts.items():
        assert by_file[name] == python_records("\n".join(ls)), name


def test_quoted_fields_line_breaks_and_bad_counts(spark):
    # Made-up review export for the test: CRLF lines, a quoted comma, a doubled
    # quote, a line break inside quotes, a short record and a long one.
    text = "\r\n".join(
        [
            "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp",
            'r1,o1,5,,"hello, ""world""",2017-01-01 00:00:00,2017-01-02 00:00:00',
            'r2,o2,4,t,"two\r\nlines",2017-01-01 00:00:00,"2017-01-02 10:00:00\r"',
            "r3,o3,1,,short",
            "r4,o4,2,,m,d,a,extra",
            ",,,,,,",
        ]
    )
    lines = lines_of(spark, {"landing/reviews/batch=0/a.csv": text})
    split = ingest.review_exports(lines)
    rows = sorted(split.accepted.collect(), key=lambda r: str(r["review_id"]))
    assert [r["review_id"] for r in rows] == [None, "r1", "r2"]
    assert rows[1]["review_comment_message"] == 'hello, "world"'
    assert rows[2]["review_comment_message"] == "two\r\nlines"
    assert rows[2]["review_answer_timestamp"] == "2017-01-02 10:00:00\r"
    rejects = sorted(split.rejected.collect(), key=lambda r: r["line_no"])
    assert [(r["line_no"], r["field_count"], r["expected"], r["reason"]) for r in rejects] == [
        (5, 5, 7, "too_few_fields"),
        (6, 8, 7, "too_many_fields"),
    ]
    assert rejects[0]["record"] == "r3,o3,1,,short"


def test_header_with_carriage_return_binds_last_column(spark):
    # Made-up export whose last header name keeps its carriage return.
    text = "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\r\nr1,o1,5,,,c,a\r"
    split = ingest.review_exports(lines_of(spark, {"landing/reviews/x.csv": text}))
    assert split.accepted.collect()[0]["review_answer_timestamp"] == "a"


def test_values_cut_to_width_but_message_whole(spark):
    long = "x" * 300
    text = "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n" + f"r,o,5,{long},{long},c,a"
    row = ingest.review_exports(lines_of(spark, {"landing/reviews/x.csv": text})).accepted.collect()[0]
    assert len(row["review_comment_title"]) == 255
    assert len(row["review_comment_message"]) == 300


def test_record_split_across_chunks(spark):
    # Made-up file whose quoted records span the chunk boundaries.
    body = ['a,"multi', "line", 'text",b'] * 3
    text = "x,y\n" + "\n".join(body)
    parsed = exports.parsed_records(lines_of(spark, {"f.csv": text}), chunk_lines=2).orderBy("line_no").collect()
    assert [r["line_no"] for r in parsed] == [1, 2, 5, 8]
    assert parsed[1]["fields"] == ["a", "multi\nline\ntext", "b"]


def test_translation_load_is_strict(spark, tmp_path):
    # Made-up lookup file for the test; the second version has a malformed last record.
    good = "product_category_name,product_category_name_english\r\na,b\r\nc,d\r"
    lines = lines_of(spark, {ingest.TRANSLATION_FILE: good})
    counts = ingest.load_translation_export(lines, str(tmp_path / "t"))
    assert counts["loaded"] == 2
    bad = lines_of(spark, {ingest.TRANSLATION_FILE: good + "\ne,f,g\r"})
    with pytest.raises(ingest.LoadError):
        ingest.load_translation_export(bad, str(tmp_path / "t2"))
    assert not (tmp_path / "t2").exists()


def test_manifest_binds_by_name_and_rejects_unknown_columns(spark, tmp_path):
    # Made-up seller exports for the test: reordered header, a short record, an unknown column.
    files = {
        "landing/sellers/a.csv": "seller_state,seller_id,seller_city\nSP,s1,x\nRJ,s2",
        "landing/other/b.csv": "seller_id,colour\ns3,red",
    }
    lines = lines_of(spark, files)
    counts = ingest.load_manifest(lines, str(tmp_path / "raw"), str(tmp_path / "rej"))
    assert counts["sellers"] == {"read": 2, "loaded": 1, "rejected": 1}
    row = spark.read.parquet(str(tmp_path / "raw" / "sellers")).collect()[0]
    assert (row["seller_id"], row["seller_state"], row["seller_zip_code_prefix"]) == ("s1", "SP", None)
    with pytest.raises(ingest.LoadError):
        ingest.load_manifest(lines, str(tmp_path / "raw2"), str(tmp_path / "rej2"), [("landing/other/*.csv", "sellers")])
    assert ingest.table_name("src_sellers_dataset.csv", prefix="src_") == "sellers"


def test_loading_twice_doubles_rows(spark, small_dir, tmp_path):
    lines = read_export_lines(spark, small_dir)
    first = ingest.load_review_exports(lines, str(tmp_path / "r"), str(tmp_path / "x"))
    ingest.load_review_exports(lines, str(tmp_path / "r"), str(tmp_path / "x"))
    assert spark.read.parquet(str(tmp_path / "r")).count() == 2 * first["loaded"]
    total = lines.where(F.col("file_name").startswith("landing/reviews/")).select("file_name").distinct().count()
    records = exports.parsed_records(lines.where(F.col("file_name").startswith("landing/reviews/"))).count()
    assert first["read"] == records - total


def test_landed_files_read_as_lines(spark, small_dir, tmp_path):
    from mercato.sources.raw import read_export_files

    lines = read_export_lines(spark, small_dir)
    expected = {}
    for r in lines.collect():
        expected.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    landing = tmp_path / "landing"
    for name, numbered in expected.items():
        path = landing / name
        path.parent.mkdir(parents=True, exist_ok=True)
        text = "\n".join(numbered[i] for i in sorted(numbered)) + "\n"
        path.write_bytes(text.encode("utf-8"))
    got = read_export_files(spark, str(landing)).collect()
    assert {(r["file_name"], r["line_no"], r["line"]) for r in got} == {
        (f, i, line) for f, numbered in expected.items() for i, line in numbered.items()
    }
    split = ingest.review_exports(read_export_files(spark, str(landing)))
    assert split.accepted.count() == ingest.review_exports(lines).accepted.count()


def test_explicit_mapping_renames_header_names(spark):
    # Made-up export whose header uses other names for two columns.
    text = "id,order,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\nr1,o1,5,,,c,a"
    split = ingest.review_exports(lines_of(spark, {"landing/reviews/m.csv": text}), {"id": "review_id", "order": "order_id"})
    row = split.accepted.collect()[0]
    assert (row["review_id"], row["order_id"], row["review_answer_timestamp"]) == ("r1", "o1", "a")
