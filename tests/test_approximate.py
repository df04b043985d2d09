"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect
import re
from collections import defaultdict

import pytest

from taxilake.plans import jobs
from taxilake.plans.pipeline import pipeline
from taxilake.sources.layouts import GPS, ZONE
from tests.conftest import data_dir

SCALE = "sf0.01"


def within_rank(values: list[float], v: float, q: float) -> bool:
    n = len(values)
    below = bisect.bisect_left(values, v)
    at_or_below = bisect.bisect_right(values, v)
    return below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


@pytest.fixture(scope="module")
def p(spark):
    return pipeline(spark, data_dir(SCALE))


def test_total_quantiles_have_one_percent_rank_error(spark, p):
    by_zone = defaultdict(list)
    for r in p.fact_rows.select("pu_location_id", "total_amount").collect():
        by_zone[r.pu_location_id].append(r.total_amount)
    out = jobs.approx_total_quantiles_by_zone(spark, data_dir(SCALE)).collect()
    assert len(out) == len(by_zone)
    for r in out:
        values = sorted(by_zone[r.pu_location_id])
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values and within_rank(values, v, q), (r.pu_location_id, q, v)


def test_duration_quantiles_have_one_percent_rank_error(spark, p):
    by_hour = defaultdict(list)
    for r in p.star_rows.select("hour", "trip_duration_min").collect():
        by_hour[r.hour].append(r.trip_duration_min)
    for r in jobs.approx_duration_quantiles_by_hour(spark, data_dir(SCALE)).collect():
        values = sorted(by_hour[r.hour])
        assert r.n == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert within_rank(values, v, q), (r.hour, q, v)


def test_distinct_trips_within_five_percent(spark, p):
    exact = defaultdict(int)
    for r in p.silver.select("pickup_datetime").collect():
        exact[r.pickup_datetime.date()] += 1
    rows = defaultdict(int)
    for r in p.candidates.select("pickup_datetime").collect():
        rows[r.pickup_datetime.date()] += 1
    out = jobs.approx_distinct_trips_by_day(spark, data_dir(SCALE)).collect()
    assert {r.pickup_date for r in out} == set(exact)
    for r in out:
        assert r.candidate_rows == rows[r.pickup_date]
        assert abs(r.approx_trips - exact[r.pickup_date]) <= 0.05 * exact[r.pickup_date]


INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN)")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def kind_of(values) -> str:
    from datetime import datetime
    present = [v for v in values if v is not None]
    if not present:
        return "string"
    if all(INT.fullmatch(v) and -2**31 <= int(v) < 2**31 for v in present):
        return "int"
    if all(DEC.fullmatch(v) for v in present):
        return "double"

    def is_time(v):
        if not TS.fullmatch(v):
            return False
        try:
            datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            return True
        except ValueError:
            return False
    if all(is_time(v) for v in present):
        return "timestamp"
    return "string"


def test_schema_comparison_matches_brute_force(spark, p):
    gps = p.src.gps_lines().collect()
    zone = p.src.zone_lines().collect()
    out = {r.position: r for r in jobs.schema_generation_compare(spark, data_dir(SCALE)).collect()}
    for i, (a, b) in enumerate(zip(GPS.fields, ZONE.fields), start=1):
        want1, want2 = kind_of([r[a] for r in gps]), kind_of([r[b] for r in zone])
        got = out[i]
        assert (got.v1_name, got.v2_name) == (a, b)
        assert (got.v1_type, got.v2_type, got.same_type) == (want1, want2, want1 == want2), i


def test_header_check_matches_brute_force(spark, p):
    expected = {"zone": [f.lower() for f in ZONE.fields], "gps": [f.lower() for f in GPS.fields]}
    out = {r.source_file: r for r in jobs.delivery_header_check(spark, data_dir(SCALE)).collect()}
    for d in p.src.deliveries().collect():
        names = [x.strip(" ").lower() for x in d.header.split(",")] if d.header is not None else None
        assert out[d.source_file].header_ok == (names == expected.get(d.folder))
        assert out[d.source_file].field_count == (len(names) if names is not None else None)


def test_sketch_path_on_large_days_ignores_repeats(spark):
    from pyspark.sql import functions as F

    from taxilake.plans.reports import approx_distinct_trips_by_day
    ids = spark.range(60_000).select(
        F.md5(F.col("id").cast("string")).alias("trip_id"),
        F.when(F.col("id") % 2 == 0, F.lit("2019-03-04 10:00:00"))
        .otherwise(F.lit("2019-03-05 10:00:00")).cast("timestamp").alias("pickup_datetime"))
    repeated = ids.unionByName(ids.where(F.col("trip_id") < "4"))
    out = {r.pickup_date.day: r for r in approx_distinct_trips_by_day(repeated).collect()}
    for day in (4, 5):
        assert abs(out[day].approx_trips - 30_000) <= 0.05 * 30_000
    assert sum(r.candidate_rows for r in out.values()) == repeated.count()
