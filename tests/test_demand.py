"""Days, taxis and forecasts against plain Python, on trips made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from taxilake.plans import demand


def test_days_are_compared_with_their_weekday(spark):
    rng = random.Random(4)
    first, last = date(2015, 12, 20), date(2018, 2, 3)
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    counts = {d: rng.choice([0, 1, 2, 2, 2, 3, 4, 9]) for d in days}
    rows = [(datetime(d.year, d.month, d.day, rng.randrange(24)),) for d, n in counts.items() for _ in range(n)]
    outside = [(datetime(2015, 12, 19, 23, 59),), (datetime(2018, 2, 4),)]
    trips = spark.createDataFrame(rows + outside * 9, "pickup_datetime timestamp")
    got = {r.date_only: tuple(r)[1:] for r in demand.unusual_days(trips, first, last).collect()}
    assert got.keys() == counts.keys()
    for d, n in counts.items():
        usual = median(counts[o] for w in range(-52, 53) if w and (o := d + timedelta(days=7 * w)) in counts)
        status = "low" if n == 0 or n < usual / 2 else "high" if n > 1.5 * usual else "normal"
        assert got[d] == (n, usual, status), d


def test_taxis_are_counted_second_by_second(spark):
    rng = random.Random(5)
    midnight = datetime(2017, 3, 2)
    trips = [(midnight + timedelta(seconds=s), midnight + timedelta(seconds=s + length))
             for s, length in ((rng.randrange(-9000, 9000), rng.randrange(1, 6000)) for _ in range(60))]
    trips += [(datetime(2017, 5, 1, 10), datetime(2017, 5, 1, 10, 20)), (datetime(2017, 5, 1, 10, 20), datetime(2017, 5, 1, 10, 40)),
              (datetime(2019, 12, 31, 23), datetime(2020, 1, 1, 0, 30)), (datetime(2018, 1, 1, 23), datetime(2018, 1, 2)),
              (datetime(2017, 7, 1), datetime(2017, 7, 1, 4, 0, 30))]  # the last is too long
    rows = [(a, b, round((b - a).total_seconds() / 60, 2)) for a, b in trips]
    frame = spark.createDataFrame(rows, "pickup_datetime timestamp, dropoff_datetime timestamp, trip_duration_min double")
    got = {r.date_only: (r.peak_trips, r.peak_start, r.mean_trips) for r in demand.occupied_taxis(frame).collect()}
    under_way = Counter(a + timedelta(seconds=i) for a, b in trips[:-1] for i in range(int((b - a).total_seconds())))
    by_day = {}
    for at, n in under_way.items():
        by_day.setdefault(at.date(), []).append((-n, at))
    assert got.keys() == by_day.keys()
    for day, moments in by_day.items():
        top, at = min(moments)
        assert got[day][:2] == (-top, at), day
        assert got[day][2] == pytest.approx(-sum(n for n, _ in moments) / 86400)


@pytest.fixture(scope="module")
def daily(spark):
    """Three zones: a busy one with a weekday shape of its own, a quiet one, and one new in 2019."""
    rng = random.Random(6)
    rows = []
    for i in range(365 * 3):
        day = date(2017, 1, 1) + timedelta(days=i)
        rows.append((1, day, (300 if day.weekday() < 5 else 100) + rng.randrange(-20, 21)))
        if rng.random() < 0.3:
            rows.append((2, day, 1))
        if day.year == 2019:
            rows.append((3, day, 5))
    return spark.createDataFrame(rows, "pu_location_id int, date_only date, trips long").checkpoint()


def test_forecasts_fit_busy_and_quiet_zones(daily):
    forecast = demand.forecast_zones(daily)
    found = {(r.pu_location_id, r.date_only): r.expected_trips for r in forecast.collect()}
    assert len(found) == 2 * 365 and {z for z, _ in found} == {1, 2}
    assert all(abs(n - (300 if d.weekday() < 5 else 100)) < 15 for (z, d), n in found.items() if z == 1)
    assert all(0 < n < 0.6 for (z, _), n in found.items() if z == 2)
    error = demand.forecast_error(demand.with_trips(forecast, daily, "trips"), daily).first()
    assert error.forecast_error <= 0.65 * error.year_before_error


def test_forecasts_do_not_see_their_own_month(daily):
    june = F.lit(date(2019, 6, 1))
    changed = daily.withColumn("trips", F.when(F.col("date_only") >= june, F.lit(9999)).otherwise(F.col("trips")))
    a, b = ({tuple(r) for r in demand.forecast_zones(d).where("date_only < '2019-07-01'").collect()} for d in (daily, changed))
    assert a == b
    assert demand.forecast_zones(daily.limit(0)).count() == 0
