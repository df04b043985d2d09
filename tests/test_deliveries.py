"""Reports on delivered files against plain Python, on made-up lines and the smallest tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from taxilake.plans import deliveries, silver
from taxilake.plans.pipeline import Sources, pipeline
from taxilake.sources.layouts import GPS, ZONE
from tests.conftest import data_dir

SCALE = "sf0.001"
START = datetime(2019, 1, 1)


def frames(spark, files, rows):
    """Deliveries of (name, folder, header, day) and lines of (name, folder, 18 texts)."""
    sent = spark.createDataFrame([(f, folder, header, START + timedelta(days=day)) for f, folder, header, day in files],
                                 "source_file string, folder string, header string, landed_at timestamp")
    lines = {layout.folder: spark.createDataFrame([(f, *texts) for f, folder, texts in rows if folder == layout.folder],
                                                  ", ".join(f"{c} string" for c in ("source_file", *layout.fields)))
             for layout in (GPS, ZONE)}
    return sent, lines


def test_resent_lines_match_a_comparison_of_all_files(spark):
    rng = random.Random(2)
    files = [(f"{folder}/{i}", folder, None, i % 4) for folder in ("gps", "zone") for i in range(7)]
    pool = [tuple(rng.choice(["", None, "a", "a,b", "1"]) for _ in range(18)) for _ in range(25)]
    rows = [(f, folder, line) for f, folder, _, _ in files[1:] for line in [pool[0]] * 3 + rng.sample(pool, rng.randint(0, 12))]
    rows += [("zone/not delivered", "zone", pool[1])]
    got = {r.source_file: tuple(r)[1:] for r in deliveries.resent_lines(*frames(spark, files, rows)).collect()}
    held = defaultdict(Counter)
    for f, _, line in rows:
        held[f][tuple(v or "" for v in line)] += 1
    for f, folder, _, day in files:
        earlier = [e for e, other, _, d in files if other == folder and (d, e) < (day, f)]
        again = sum(n for line, n in held[f].items() if any(line in held[e] for e in earlier))
        shared = {e: sum(n for line, n in held[f].items() if line in held[e]) for e in earlier}
        best = min(shared, key=lambda e: (-shared[e], e)) if again else None
        total = sum(held[f].values())
        assert got[f] == (total, again, again / total if total else None, best), f
    assert len(got) == len(files)


def test_layouts_are_described_by_position(spark):
    new = "Id , WHEN,Price"
    files = [("zone/a", "zone", new, 0), ("zone/b", "zone", "id,when,price", 1), ("gps/a", "gps", ", ".join(GPS.fields).upper(), 1),
             ("gps/none", "gps", None, 1)]
    line = lambda *first: tuple([*first, *[None] * (18 - len(first))])
    rows = [("zone/a", "zone", line("1", "2019-01-01 00:00:00", "2")), ("zone/b", "zone", line("-7", "", "2.5")),
            ("zone/b", "zone", line("99999999999", "2019-13-01 00:00:00", "NaN")), ("gps/none", "gps", line("x"))]
    found = {(r.layout, r.position): tuple(r)[2:] for r in deliveries.layout_catalog(*frames(spark, files, rows)).collect()}
    assert len(found) == 3 + 18
    assert found["id,when,price", 1] == ("id", None, 2, "double", 2, 1, 0, 0)
    assert found["id,when,price", 2] == ("when", None, 2, "string", 0, 0, 1, 1)
    assert found["id,when,price", 3] == ("price", None, 2, "double", 1, 2, 0, 0)
    assert found[",".join(GPS.fields), 4] == ("passenger_count", "v1_gps", 1, "string", 0, 0, 0, 0)


@pytest.fixture(scope="module")
def landed(spark):
    src = Sources(spark, data_dir(SCALE))
    return src.deliveries(), {"zone": src.zone_lines(), "gps": src.gps_lines()}


def unified(bound):
    return silver.repair_unified(silver.conform_by_layout(bound.where("layout IS NOT NULL"), "fields", "layout"))


def test_fitting_headers_give_the_unified_trips(spark, landed):
    sent, lines = landed
    fitting = F.when(F.col("folder") == "gps", ",".join(GPS.fields)).otherwise(F.lit(",".join(ZONE.fields)))
    got = unified(deliveries.bound_by_header(sent.withColumn("header", fitting), lines))
    want = pipeline(spark, data_dir(SCALE)).unified
    assert got.schema.names == want.schema.names
    assert Counter(map(str, got.collect())) == Counter(map(str, want.collect()))


def test_misplaced_files_are_read_in_their_own_layout(spark, landed):
    sent, lines = landed
    got = unified(deliveries.bound_by_header(sent, lines))
    moved = sent.where("folder = 'zone' AND header LIKE '%longitude%'").select("source_file")
    old = lines["zone"].join(moved, "source_file", "left_semi").toDF("source_file", *GPS.fields)
    want = silver.silver_trips_unified(lines["gps"].union(old), lines["zone"].join(moved, "source_file", "left_anti"))
    assert old.count() > 0
    assert Counter(map(str, got.collect())) == Counter(map(str, want.collect()))


def test_months_close_when_their_last_trip_arrives(spark, landed):
    sent, lines = landed
    when = {r.source_file: r.landed_at for r in sent.collect()}
    first = {}
    for r in silver.silver_candidates(lines["zone"], keep=("source_file",)).collect():
        if r.source_file in when:
            at = min(first.get(r.trip_id, (when[r.source_file],))[0], when[r.source_file])
            first[r.trip_id] = (at, r.pickup_datetime)
    new = Counter((p.date().replace(day=1), a.date().replace(day=1)) for a, p in first.values())
    rows = deliveries.month_closing(sent, lines["zone"]).collect()
    assert {(r.pickup_month, r.landed_month): r.new_trips for r in rows} == new
    for r in rows:
        known = sum(n for (p, a), n in new.items() if p == r.pickup_month and a <= r.landed_month)
        assert r.known_trips == known
        assert r.known_share == known / sum(n for (p, _), n in new.items() if p == r.pickup_month)


def test_changed_columns_match_a_count_of_all_shapes(spark):
    rng = random.Random(8)
    files = [(f"{folder}/{i}", folder, None, (i * 3) % 5) for folder in ("gps", "zone") for i in range(6)]
    values = [None, "", "12", "-73.98", "N", "n/a", "2019-01-01 10:00:00", "Cash 1", "É", "7"]
    rows = [(f, folder, tuple(rng.choice(values[i % 4:i % 4 + 5]) for i in range(18)))
            for f, folder, _, _ in files[1:] for _ in range(rng.randint(1, 9))]
    rows += [("zone/not delivered", "zone", ("1",) * 18)]
    got = {(r.source_file, r.position): tuple(r)[2:] for r in deliveries.column_changes(*frames(spark, files, rows)).collect()}
    shape = lambda v: re.sub("[A-Za-z]+", "a", re.sub("[0-9]+", "9", v or ""))
    held = defaultdict(list)
    for f, _, line in rows:
        held[f].append([shape(v) for v in line])
    assert len(got) == 18 * (len(files) - 1)
    for layout in (GPS, ZONE):
        order = [f for _, f in sorted((day, f) for f, folder, _, day in files if folder == layout.folder and f in held)]
        for n, f in enumerate(order):
            for i, name in enumerate(layout.fields):
                column, changed, new = got[f, i + 1]
                assert column == name
                if n == 0:
                    assert changed is None and new is None
                    continue
                own, last = ([line[i] for line in held[x]] for x in (f, order[n - 1]))
                seen = {line[i] for x in order[:n] for line in held[x]}
                assert changed == pytest.approx(sum(abs(own.count(s) / len(own) - last.count(s) / len(last)) for s in {*own, *last}) / 2)
                assert new == pytest.approx(sum(s not in seen for s in own) / len(own))
