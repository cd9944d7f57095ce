"""A second end-to-end refresh loads what has landed since the first, once."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from mercato.plans.refresh import refresh_end_to_end
from mercato.sources import exports


def test_second_run_loads_new_files_once(spark, tiny_dir):
    root, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    shutil.copytree(tiny_dir, root, dirs_exist_ok=True)
    os.chmod(root, 0o755)  # the copy takes over a read-only mode
    lines = spark.read.parquet(f"{tiny_dir}/mkt_export_lines.parquet")
    first = {r.table_name: r.rows for r in refresh_end_to_end(spark, root, out).collect()}
    # Made up for the test: one more seller file with one new seller.
    header = lines.where("file_name LIKE 'landing/sellers/%' AND line_no = 1").select("line").first()[0]
    values = {"seller_id": "f" * 32, "seller_zip_code_prefix": "01001", "seller_city": "sao paulo", "seller_state": "SP"}
    row = ",".join(values[name.strip()] for name in header.split(","))
    new = [("landing/sellers/sellers_new.csv", 1, header), ("landing/sellers/sellers_new.csv", 2, row)]
    landed = lines.unionByName(spark.createDataFrame(new, "file_name string, line_no long, line string"))
    shutil.move(f"{root}/mkt_export_lines.parquet", f"{root}/old_lines.parquet")
    landed.write.parquet(f"{root}/mkt_export_lines.parquet")
    for _ in range(2):
        again = {r.table_name: r.rows for r in refresh_end_to_end(spark, root, out).collect()}
        assert again["dim_seller"] == first["dim_seller"] + 1
        assert again["fact_orders"] == first["fact_orders"]


def test_commas_inside_quotes_do_not_split(spark):
    cases = {
        'x"1,2"y,z': ['x"1,2"y', "z"],
        '"a ""b"", c",,d': ['"a ""b"", c"', "", "d"],
        ",a,": ["", "a", ""],
        'a,"open, to the end': ["a", '"open, to the end'],
    }
    rows = spark.createDataFrame([(k,) for k in cases], "record string").select("record", exports.split_fields(F.col("record")))
    assert dict(map(tuple, rows.collect())) == cases
