"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import pytest

from taxilake.plans import jobs, silver
from taxilake.plans.pipeline import pipeline
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def p(spark):
    return pipeline(spark, data_dir("sf0.01"))


def test_no_python_in_core_plans(spark, p):
    for df in (p.silver, p.unified, p.star_rows, p.dim_datetime):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_dedup_combines_before_the_shuffle(spark, p):
    text = p.silver._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in text


def test_fact_numbering_windows_only_the_partition_counts(spark, p):
    text = plan(p.fact)
    fact_side, _, counts_side = text.partition("BroadcastExchange")
    assert "Window" not in fact_side
    assert "Window" in counts_side


def test_star_broadcasts_small_dimensions_and_never_shuffles_the_fact(spark, p):
    text = plan(p.star_rows)
    assert text.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in text


def test_scan_reads_only_needed_columns(spark):
    df = jobs.vendor_code_audit(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<VendorID:string>" in text or "struct<VendorID:string>" in text


def test_reports_shuffle_only_the_columns_they_read(spark):
    text = plan(jobs.congestion_surcharge_by_month(spark, data_dir("sf0.01")))
    (dedup,) = [x for x in text.splitlines() if "partial_min_by" in x]
    assert "HashAggregate" in dedup and "congestion_surcharge" in dedup
    assert not any(c in dedup for c in ("tip_amount", "passenger_count", "fare_amount", "store_and_fwd_flag"))


def test_both_dedups_keep_the_same_row_of_each_trip(spark, p):
    # made-up lines: three of one trip that differ outside the trip's key, and one with other nulls
    line = {c: "1" for c in p.bronze_v2.columns} | {
        "tpep_pickup_datetime": "2017-03-04 05:06:07", "tpep_dropoff_datetime": "2017-03-04 05:16:07"}
    lines = spark.createDataFrame([line | {"tip_amount": tip, "passenger_count": n}
                                   for tip, n in (("1.5", "2"), ("2.5", None), (None, "4"), ("2.5", None))],
                                  p.bronze_v2.schema)
    for rows in (lines, p.bronze_v2):
        whole, pruned = silver.silver_trips(rows), silver.silver_for_reports(rows)
        assert whole.exceptAll(pruned).isEmpty() and pruned.exceptAll(whole).isEmpty()
    assert silver.silver_trips(lines).count() == 1
