"""Streams over a backlog of landed files take few batches and still judge each file in turn."""

from __future__ import annotations

import os

import pytest

from taxilake.session import configure_session, state_root
from taxilake.sources.layouts import ZONE
from taxilake.streaming import streams

# Made-up pickups: the second file moves the watermark on, the third has one late row, the fourth two.
PICKUPS = [["2019-03-01 10:00:00"], ["2019-03-10 10:00:00", "2019-02-01 10:00:00"],
           ["2019-03-07 10:00:00", "2019-03-07 09:59:59"], ["2019-03-01 00:00:00", "2019-03-02 00:00:00", "n/a"]]


@pytest.fixture
def landing(spark, tmp_path):
    state_root(configure_session(spark))
    for i, pickups in enumerate(PICKUPS):
        rows = [(f"zone/{i}", *(p if f == "tpep_pickup_datetime" else "" for f in ZONE.fields)) for p in pickups]
        name = tmp_path / "landing" / f"{9 - i}.parquet"  # names run against the landing order
        name.parent.mkdir(exist_ok=True)
        spark.createDataFrame(rows, streams.LANDED_SCHEMA).toPandas().to_parquet(name)
        os.utime(name, (1_000_000 + i, 1_000_000 + i))
    return tmp_path


@pytest.mark.parametrize("files_per_batch, batches", [(1, 4), (3, 2), (streams.FILES_PER_BATCH, 1)])
def test_late_rows_do_not_depend_on_the_batches(spark, landing, files_per_batch, batches):
    state = f"{landing}/state"
    streams.late_data_stream(spark, f"{landing}/landing", state, f"{landing}/chk",
                             files_per_batch=files_per_batch).awaitTermination()
    got = {str(r.pickup_date): (r.on_time_rows, r.late_rows) for r in streams.late_data_daily_counts(spark, state).collect()}
    assert got == {"2019-03-01": (1, 1), "2019-03-10": (1, 0), "2019-02-01": (0, 1), "2019-03-07": (1, 1), "2019-03-02": (0, 1)}
    assert spark.read.parquet(f"{state}/watermark").count() == batches


def test_a_backlog_reaches_bronze_in_one_batch(spark, landing):
    streams.bronze_stream(spark, f"{landing}/landing", f"{landing}/bronze", f"{landing}/chk").awaitTermination()
    bronze = spark.read.parquet(f"{landing}/bronze")
    assert bronze.count() == sum(map(len, PICKUPS))
    assert bronze.select("ingestion_timestamp").distinct().count() == 1


def test_late_rows_are_found_without_reading_the_other_fields(spark, landing, monkeypatch):
    seen = []
    monkeypatch.setattr(streams, "_late_rows_sink", lambda root: lambda batch, epoch: seen.append(set(batch.columns)))
    streams.late_data_stream(spark, f"{landing}/landing", f"{landing}/state", f"{landing}/chk").awaitTermination()
    assert seen == [{"source_file", "tpep_pickup_datetime", "file", "landed"}]


def test_stream_state_is_written_without_looking_keys_up_again(spark):
    configure_session(spark)
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"
