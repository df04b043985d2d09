"""Incremental maintenance ends where a full rebuild does."""

from __future__ import annotations

from pyspark.sql import functions as F

from taxilake.plans import jobs
from taxilake.plans.pipeline import pipeline
from tests.conftest import data_dir

SCALE = "sf0.001"


def test_merge_gives_the_batch_trip_set(spark):
    d = data_dir(SCALE)
    merged = jobs.silver_trips_merge(spark, d)
    batch = pipeline(spark, d).silver
    assert merged.count() == merged.select("trip_id").distinct().count()
    assert sorted(r.trip_id for r in merged.select("trip_id").collect()) == \
        sorted(r.trip_id for r in batch.select("trip_id").collect())


def test_fact_refresh_is_gap_free_and_matches_rebuild_keys(spark):
    d = data_dir(SCALE)
    inc = jobs.fact_trips_incremental_refresh(spark, d)
    stats = inc.agg(F.min("fact_id"), F.max("fact_id"), F.count_distinct("fact_id"),
                    F.count("*")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
    full = pipeline(spark, d).fact
    cols = ["fact_id", "datetime_id", "pu_location_id", "do_location_id", "year"]
    assert sorted(inc.select(*cols).collect()) == sorted(full.select(*cols).collect())


def test_incremental_bronze_load_commits_each_file_once(spark):
    d = data_dir(SCALE)
    out = {r.source_file: r.rows_loaded for r in jobs.incremental_bronze_load(spark, d).collect()}
    p = pipeline(spark, d)
    zone = {r.source_file: r["count"] for r in p.src.zone_lines().groupBy("source_file").count().collect()}
    gps = {r.source_file: r["count"] for r in p.src.gps_lines().groupBy("source_file").count().collect()}
    for f, n in {**zone, **gps}.items():
        assert out.get(f) == n, f
    assert all(v == 0 for f, v in out.items() if f not in zone and f not in gps)


class Stop(Exception):
    """Raised to stop a run at a chosen write, as a lost job would."""


def _stop_at(lake, table_name):
    write = lake.write

    def failing(df, layer, table, *args, **kwargs):
        if table == table_name:
            raise Stop(table)
        return write(df, layer, table, *args, **kwargs)
    lake.write = failing
    return write


def test_bronze_run_stopped_before_its_ledger_commit_is_redone_once(spark):
    from datetime import datetime

    from taxilake.plans import bronze
    from taxilake.plans.pipeline import Sources
    from taxilake.sources.lakehouse import Lakehouse
    from taxilake.sources.layouts import GPS, ZONE

    src = Sources(spark, data_dir(SCALE))
    lake = Lakehouse.in_state_root(spark, "tests")
    deliveries = src.deliveries()
    lines = {"zone": src.zone_lines(), "gps": src.gps_lines()}
    end = datetime(2100, 1, 1)
    write = _stop_at(lake, bronze.LEDGER_TABLE)
    try:
        bronze.incremental_load(lake, deliveries, lines, end)
    except Stop:
        pass
    lake.write = write
    assert not lake.exists("bronze", bronze.LEDGER_TABLE)
    bronze.incremental_load(lake, deliveries, lines, end)
    bronze.incremental_load(lake, deliveries, lines, end)
    for layout, raw in ((ZONE, src.zone_lines()), (GPS, src.gps_lines())):
        assert bronze.committed_bronze(lake, layout).count() == raw.count()


def test_merge_stopped_before_its_ledger_write_inserts_nothing_twice(spark):
    from taxilake.plans import incremental
    from taxilake.plans.pipeline import Sources
    from taxilake.sources.lakehouse import Lakehouse

    src = Sources(spark, data_dir(SCALE))
    lake = Lakehouse.in_state_root(spark, "tests")
    lines, deliveries = src.zone_lines(), src.deliveries()
    write = _stop_at(lake, incremental.LEDGER_TABLE)
    try:
        incremental.merge_new_files(lake, lines, deliveries)
    except Stop:
        pass
    lake.write = write
    incremental.merge_new_files(lake, lines, deliveries)
    merged = lake.read("silver", incremental.SILVER_TABLE)
    assert merged.count() == merged.select("trip_id").distinct().count()
    assert merged.count() == pipeline(spark, data_dir(SCALE)).silver.count()


def test_fact_refresh_rewrites_only_later_years(spark):
    import os

    from taxilake.plans import incremental
    from taxilake.plans.incremental import MergeOptions
    from taxilake.plans.pipeline import Sources
    from taxilake.sources.lakehouse import Lakehouse

    src = Sources(spark, data_dir(SCALE))
    lake = Lakehouse.in_state_root(spark, "tests")
    incremental.merge_new_files(lake, src.zone_lines(), src.deliveries(),
                                MergeOptions(refresh_fact=True))
    root = lake.path("gold", "fact_trips").replace("file:", "")

    def files(year):
        d = os.path.join(root, f"year={year}")
        return sorted(os.listdir(d)) if os.path.isdir(d) else []

    before = {y: files(y) for y in (2016, 2017, 2018, 2019)}
    later = lake.read("silver", incremental.SILVER_TABLE).where(F.year("pickup_datetime") == 2019)
    assert incremental.refresh_fact(lake, later) == 2019
    for y in (2016, 2017, 2018):
        assert files(y) == before[y]
    assert files(2019) != before[2019]
    fact = lake.read("gold", "fact_trips")
    stats = fact.agg(F.min("fact_id"), F.max("fact_id"), F.count_distinct("fact_id"),
                     F.count("*")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


def test_strict_build_fails_before_writing_and_keeps_previous_silver(spark):
    import pytest as _pytest

    from taxilake.plans import jobs as J
    from taxilake.sources.lakehouse import Lakehouse
    from taxilake.sources.layouts import ZONE

    lake = Lakehouse.in_state_root(spark, "tests")
    good = spark.createDataFrame(
        [("1", "2019-03-04 08:15:30", "2019-03-04 08:27:50", "2", "2.50", "1", "N", "1", "23",
          "1", "10.00", "0.50", "0.50", "2.00", "0.00", "0.30", "15.30", "2.50")], ZONE.schema)
    before = J.build_silver(lake, good).collect()
    bad = good.withColumn("tpep_dropoff_datetime", F.lit("n/a"))
    with _pytest.raises(ValueError, match="tpep_dropoff_datetime"):
        J.build_silver(lake, bad, strict_times=True)
    assert lake.read("silver", "silver_trips").collect() == before


def test_a_stop_at_any_write_is_made_good_by_the_rerun(spark):
    """The last batch is stopped at each write in turn; the rerun ends where a rebuild does."""
    import pytest as _pytest

    from taxilake.plans import incremental
    from taxilake.plans.incremental import MergeOptions
    from taxilake.plans.pipeline import Sources
    from taxilake.sources.lakehouse import Lakehouse

    src = Sources(spark, data_dir(SCALE))
    lines, deliveries = src.zone_lines().cache(), src.deliveries()
    full = pipeline(spark, data_dir(SCALE))
    minutes = full.silver.select(F.date_trunc("minute", "pickup_datetime")).distinct().count()
    batches = len(incremental.file_batches(deliveries, lines, 12))
    options = MergeOptions(files_per_batch=12, update_time_dimension=True, refresh_fact=True)
    for table in ("dim_datetime", "fact_trips", incremental.LEDGER_TABLE):
        lake = Lakehouse.in_state_root(spark, "tests")
        write, seen = lake.write, []

        def stopping(df, layer, name, *args, **kwargs):
            seen.append(name)
            if name == table and seen.count(table) == batches:
                raise Stop(table)
            return write(df, layer, name, *args, **kwargs)

        lake.write = stopping
        with _pytest.raises(Stop):
            incremental.merge_new_files(lake, lines, deliveries, options)
        lake.write = write
        incremental.merge_new_files(lake, lines, deliveries, options)
        assert lake.read("gold", "dim_datetime").count() == minutes
        assert lake.read("gold", "fact_trips").count() == full.fact.count()


def test_a_long_backlog_is_merged_in_few_growing_batches(spark):
    from taxilake.plans.incremental import file_batches

    names = [f"zone/{i:04d}" for i in range(1000)]
    lines = spark.createDataFrame([(n,) for n in names], "source_file string")
    deliveries = spark.createDataFrame([(n, "zone", i) for i, n in enumerate(names)], "source_file string, folder string, landed_at long")
    batches = file_batches(deliveries, lines, 3)
    assert sum(batches, []) == names
    assert [len(b) for b in batches] == [3, 9, 36, 144, 576, 232]
    assert file_batches(deliveries, lines, 3, set(names[:990])) == [names[990:]]


def test_a_merged_batch_is_stored_once_beside_silver(spark, monkeypatch):
    from taxilake.plans.incremental import merge_batch
    from taxilake.sources.lakehouse import Lakehouse
    from taxilake.sources.layouts import ZONE

    # made-up trips, one per file but for the last two files, which share one
    values = {"VendorID": "1", "tpep_dropoff_datetime": "2019-03-04 09:00:00", "trip_distance": "2.5", "total_amount": "10"}
    rows = [(name, *({**values, "tpep_pickup_datetime": f"2019-03-04 08:0{minute}:00"}.get(f) for f in ZONE.fields))
            for name, minute in (("a", 1), ("b", 2), ("c", 2))]
    lines = spark.createDataFrame(rows, "source_file string, " + ", ".join(f"`{f}` string" for f in ZONE.fields))
    lake = Lakehouse.in_state_root(spark, "tests")
    kind, stored = type(lines), []
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda self, *a, **k: stored.append(1) or checkpoint(self, *a, **k))
    for files in (["a", "b"], ["b", "c"], ["c"]):
        merge_batch(lake, lines, files)
    assert len(stored) == 3
    assert lake.read("silver", "silver_trips").count() == 2
