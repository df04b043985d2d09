"""Bronze keeps every raw line exactly, with one audit stamp per write."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from taxilake.__main__ import job_names
from taxilake.plans import jobs
from taxilake.plans.pipeline import Sources
from taxilake.sources.layouts import GPS, ZONE
from tests.conftest import data_dir

SCALE = "odd"


@pytest.mark.parametrize("layout,job,lines", [
    (ZONE, jobs.bronze_zone_ingest, "zone_lines"),
    (GPS, jobs.bronze_gps_ingest, "gps_lines"),
])
def test_ingest_is_an_exact_round_trip(spark, layout, job, lines):
    stored = job(spark, data_dir(SCALE))
    raw = getattr(Sources(spark, data_dir(SCALE)), lines)().select(*layout.fields)
    kept = stored.select(*layout.fields)
    assert kept.exceptAll(raw).count() == 0 and raw.exceptAll(kept).count() == 0
    tags = stored.agg(F.count_distinct("ingestion_timestamp"), F.count_distinct("source"),
                      F.min("layer"), F.min("schema_version")).first()
    assert tags[0] == 1 and tags[1] == 1
    assert (tags[2], tags[3]) == ("bronze", layout.schema_version)
    assert len(stored.columns) == 22


def test_quarantine_and_bronze_partition_the_lines(spark):
    d = data_dir(SCALE)
    held = jobs.bronze_zone_quarantine(spark, d)
    raw = Sources(spark, d).zone_lines()
    bad = {r.source_file for r in jobs.delivery_header_check(spark, d).collect()
           if not r.header_ok}
    assert held.count() == raw.where(F.col("source_file").isin(*bad)).count()


def test_command_line_lists_every_job():
    names = job_names()
    assert "warehouse_build" in names and "trips_by_year_time_of_day" in names
    assert len(names) >= 60
