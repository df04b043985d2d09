"""Properties that must hold whatever the partitioning or the run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from taxilake.operators.sequence import with_gap_free_ids
from taxilake.operators.summary import top_with_ties
from taxilake.plans import jobs
from taxilake.plans.pipeline import pipeline
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def p(spark):
    return pipeline(spark, data_dir("sf0.01"))


def test_gap_free_ids_with_a_hot_key(spark):
    df = spark.range(5000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id"))
                                  .alias("k"), F.col("id").alias("tie"))
    out = with_gap_free_ids(df, ["k", "tie"], "rid", num_partitions=6)
    rows = out.orderBy("rid").collect()
    assert [r.rid for r in rows] == list(range(1, 5001))
    keys = [(r.k, r.tie) for r in rows]
    assert keys == sorted(keys)


def test_dedup_survivor_is_deterministic(spark, p):
    first = sorted(p.silver.collect())
    again = sorted(pipeline(spark, data_dir("sf0.01")).silver.collect())
    assert first == again


def test_star_keeps_fact_row_count(spark, p):
    assert p.star_rows.count() == p.fact_rows.count()


def test_top_with_ties_matches_rank(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 4), ("d", 3), ("e", 3), ("f", 1)],
                               "k string, n long")
    got = sorted((r.k, r.rank) for r in top_with_ties(df, "n", 3).collect())
    assert got == [("a", 1), ("b", 1), ("c", 3)]
    got4 = sorted((r.k, r.rank) for r in top_with_ties(df, "n", 4).collect())
    assert got4 == [("a", 1), ("b", 1), ("c", 3), ("d", 4), ("e", 4)]


def test_silver_rejects_account_for_every_row(spark):
    d = data_dir("sf0.01")
    rejects = sum(r.row_count for r in jobs.silver_rejects(spark, d).collect())
    p2 = pipeline(spark, d)
    assert rejects + p2.silver.count() == p2.bronze_v2.count()


def test_rerun_gives_same_gold_counts(spark):
    d = data_dir("sf0.001")
    a = sorted(jobs.gold_star_build(spark, d).collect())
    b = sorted(jobs.gold_star_build(spark, d).collect())
    assert a == b
