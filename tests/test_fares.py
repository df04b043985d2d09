"""Charges: their components, estimates and subtotals."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from taxilake.plans import fares, silver
from taxilake.plans.pipeline import pipeline
from tests.conftest import data_dir


def test_gaps_of_half_a_cent_still_balance(spark):
    at, nan = datetime(2015, 3, 1), float("nan")
    amounts = [  # total, then its components
        (10.0, 9.0, 1.0, None), (10.005, 10.0, None, None), (0.3, 0.1, 0.2, None), (10.006, 10.0, None, None),
        (9.99, 10.0, None, None), (None, 1.0, None, None), (5.0, nan, None, None), (nan, 1.0, None, None),
        (1e20, 1.0, None, None), (8.345, 8.0, 0.34, None)]
    columns = ["total_amount", *fares.COMPONENTS]
    rows = [("v1_gps", at, *a, *[None] * (len(columns) - 4)) for a in amounts]
    trips = spark.createDataFrame(rows, "schema_version string, pickup_datetime timestamp, " + ", ".join(f"{c} double" for c in columns))
    (r,) = fares.reconcile_components(trips.where("total_amount < 1e15 OR total_amount IS NULL OR isnan(total_amount)")).collect()
    assert tuple(r)[3:] == (9, 3, 4, 1, 1, 0.0)  # 0.006 over and 0.01 under come to 0.00
    (r,) = fares.reconcile_components(trips).collect()
    assert r.overcharged_trips == 2 and r.gap_total == pytest.approx(1e20)


def test_cube_adds_up_in_every_mix(spark):
    star = pipeline(spark, data_dir("sf0.001")).star_rows.select(
        "year", "month", "payment_id", "passenger_count", "trip_distance", "total_amount", "tip_amount",
        F.when(F.col("pu_region_group") != "Manhattan", F.col("pu_region_group")).alias("pu_region_group"))
    want = defaultdict(lambda: [0, 0, 0.0, 0.0, 0.0])
    for r in star.collect():
        quarter = (r.month + 2) // 3
        for level, period in (("all", (None,) * 3), ("year", (r.year, None, None)), ("quarter", (r.year, quarter, None)),
                              ("month", (r.year, quarter, r.month))):
            for region in ((True, None), (False, r.pu_region_group)):
                for payment in ((True, None), (False, r.payment_id)):
                    found = want[(level, *period, *region, *payment)]
                    for i, v in enumerate((1, r.passenger_count, r.trip_distance, r.total_amount, r.tip_amount)):
                        found[i] += v
    got = {tuple(r)[:8]: tuple(r)[8:] for r in fares.trip_cube(star).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values), key


def test_estimates_beat_the_median_and_ignore_what_follows_the_ride(spark):
    fact = pipeline(spark, data_dir("sf0.01")).fact_rows.checkpoint()
    past = fact.where(F.col("datetime_id").between(fares.LEARN_FROM, fares.LEARN_TO))
    model = fares.learn_charges(past)
    later = fact.where(F.col("year") == fares.ESTIMATE_YEAR)
    found = fares.estimate_charges(later, model)
    median = past.agg(F.median("total_amount")).first()[0]
    error, plain, least, n = found.agg(
        F.avg(F.abs(F.col("total_amount") - F.col("estimated_total"))), F.avg(F.abs(F.col("total_amount") - median)),
        F.min("estimated_total"), F.count("estimated_total")).first()
    assert n == later.count() and least >= 0 and error <= 0.6 * plain
    strange = later.limit(5).withColumns({"pu_location_id": F.lit(-999), "vendor_id": F.lit(None).cast("int")})
    a, b = (fares.estimate_charges(d, model).select("trip_id", "estimated_total").collect()
            for d in (strange, strange.withColumns({c: F.lit(0.0) for c in ("total_amount", "tip_amount", "trip_duration_min")})))
    assert sorted(a) == sorted(b) and all(r.estimated_total is not None for r in a)


def test_refunds_cancel_as_many_charges_as_possible(spark):
    """Charges and refunds made up for the test, so that many share vendor, times and zones."""
    rng = random.Random(3)
    at = datetime(2018, 1, 31, 23, 50)

    def rows(name, n, vendors, sign):
        return [(f"{name}{i}", rng.choice(vendors), at + timedelta(hours=rng.randrange(2)), at + timedelta(hours=3), rng.choice([None, 7]),
                 5, sign * rng.choice([4.5, 10.0])) for i in range(n)]

    schema = ("trip_id string, vendor_id int, pickup_datetime timestamp, dropoff_datetime timestamp, pu_location_id int, "
              "do_location_id int, total_amount double")
    charges, refunds = rows("c", 60, [-1, 1, 2], 1), rows("r", 40, [None, 1, 3], -1)
    settled = fares.settle_refunds(spark.createDataFrame(charges, schema), spark.createDataFrame(refunds, schema)).checkpoint()
    key = lambda r: (-1 if r[1] is None else r[1], *r[2:6], abs(r[6]))
    sides = [Counter(map(key, side)) for side in (charges, refunds)]
    pairs = sides[0] & sides[1]
    by_id = {r[0]: key(r) for r in charges + refunds}
    for refund in (False, True):
        found = [r.trip_id for r in settled.where("settled").collect() if r.is_refund == refund]
        assert Counter(by_id[i] for i in found) == pairs and len(set(found)) == len(found)
    for r in fares.net_revenue(settled).collect():
        here = lambda k: (k[1].year, k[1].month) == (r.year, r.month)
        n = sum(n for k, n in pairs.items() if here(k))
        cancelled = sum(n * k[-1] for k, n in pairs.items() if here(k))
        charged = sum(n * k[-1] for k, n in sides[0].items() if here(k))
        refunded = sum(n for k, n in sides[1].items() if here(k))
        assert tuple(r)[2:] == pytest.approx((sum(n for k, n in sides[0].items() if here(k)), refunded, n, refunded - n, charged,
                                              cancelled, charged - cancelled))


def test_refund_lines_are_those_that_silver_drops(spark):
    lines = pipeline(spark, data_dir("sf0.01")).bronze_v2
    refunds = silver.refund_lines(lines).checkpoint()
    assert refunds.count() > 0 and refunds.where("total_amount >= 0").count() == 0
    charges = silver.silver_for_reports(lines)
    assert charges.join(refunds, "trip_id", "left_semi").count() == 0
    assert charges.count() == silver.silver_trips(lines).count()
