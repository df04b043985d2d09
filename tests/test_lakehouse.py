"""Stored tables: reruns replace them, stopped runs do not, and rows keep their order."""

from __future__ import annotations

import glob

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from taxilake.sources.lakehouse import LastingLakehouse


def test_a_stopped_overwrite_keeps_the_table_and_the_next_one_replaces_it(spark, tmp_path):
    lake = LastingLakehouse(spark, str(tmp_path))
    rows = lambda: sorted(r.id for r in LastingLakehouse(spark, str(tmp_path)).read("silver", "t").collect())
    assert not lake.exists("silver", "t")
    before = lake.write(spark.range(3), "silver", "t")
    # one task fails after others have stored their rows
    broken = spark.range(100, 200, 1, 8).withColumn(
        "id", F.when(F.col("id") == 199, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")))
    with pytest.raises(PySparkException):
        lake.write(broken, "silver", "t")
    assert rows() == [0, 1, 2]
    lake.write(spark.range(5, 7), "silver", "t")
    assert rows() == [5, 6] and before.count() == 3
    lake.write(spark.range(1), "silver", "t", mode="append")
    assert rows() == [0, 5, 6] and spark.table("silver.t").count() == 3
    lake.write(spark.range(8, 9), "silver", "t")
    assert rows() == [8] and len(glob.glob(f"{tmp_path}/silver.t/rows/*")) == 2
