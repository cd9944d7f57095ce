"""Tables that loops write anew."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from mercato.plans.storage import Successive, shared_root


def test_only_the_newest_table_stays(spark):
    table = Successive(spark, "test-rounds")
    numbers = table.write(spark.range(5))
    for _ in range(3):
        numbers = table.write(numbers.select((F.col("id") * 2).alias("id")))
    assert sorted(r.id for r in numbers.collect()) == [0, 8, 16, 24, 32]
    folder = shared_root(spark).removeprefix("file:")
    assert [path[-2:] for path in glob.glob(f"{folder}/mercato/test-rounds/*/*")] == ["/3"]
