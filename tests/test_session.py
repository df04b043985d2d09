"""Session settings that every job relies on."""

from __future__ import annotations

from taxilake.session import configure_session


def test_a_scan_of_many_files_has_several_splits_for_each_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "lines")
    spark.range(0, 8 * cores, 1, 8 * cores).write.parquet(path)  # a file for each row
    assert configure_session(spark).read.parquet(path).rdd.getNumPartitions() >= 3 * cores
