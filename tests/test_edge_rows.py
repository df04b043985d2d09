"""Hand-built zone-layout rows through silver, the fact and the time dimension.

The rows below are made up for the tests; each changes one field of a base
trip to exercise one rule.
"""

from __future__ import annotations

import pytest

from taxilake.plans import silver
from taxilake.sources.layouts import ZONE

BASE = {
    "VendorID": "1", "tpep_pickup_datetime": "2019-03-04 08:15:30",
    "tpep_dropoff_datetime": "2019-03-04 08:27:50", "passenger_count": "2",
    "trip_distance": "2.50", "RatecodeID": "1", "store_and_fwd_flag": "N",
    "PULocationID": "1", "DOLocationID": "23", "payment_type": "1", "fare_amount": "10.00",
    "extra": "0.50", "mta_tax": "0.50", "tip_amount": "2.00", "tolls_amount": "0.00",
    "improvement_surcharge": "0.30", "total_amount": "15.30", "congestion_surcharge": "2.50",
}
BASE_TRIP_ID = "cdbc62737916eeea9a2bd26ef7553d93"


def rows(spark, *changes):
    data = [tuple({**BASE, **c}.get(f) for f in ZONE.fields) for c in changes]
    return spark.createDataFrame(data, ZONE.schema)


def one(df):
    out = df.collect()
    assert len(out) == 1, out
    return out[0]


@pytest.mark.parametrize("change", [
    {"trip_distance": "0"}, {"trip_distance": "-1"}, {"trip_distance": None},
    {"trip_distance": "NaN"}, {"trip_distance": "200.01"}, {"total_amount": "-0.01"},
    {"total_amount": None}, {"total_amount": "1000.01"},
    {"tpep_dropoff_datetime": "2019-03-04 08:15:30"},
    {"tpep_dropoff_datetime": "2019-03-04 08:00:00"},
    {"tpep_pickup_datetime": "2015-12-31 23:00:00", "tpep_dropoff_datetime": "2015-12-31 23:10:00"},
    {"tpep_pickup_datetime": "2020-01-01 00:00:00", "tpep_dropoff_datetime": "2020-01-01 00:10:00"},
    {"tpep_pickup_datetime": "n/a"}, {"tpep_pickup_datetime": "2017-13-45 10:00:00"},
])
def test_dropped_rows(spark, change):
    assert silver.silver_trips(rows(spark, change)).count() == 0


def test_duplicates_and_hash_collisions(spark):
    # differing only in tip: one trip, the lower tip survives
    s = one(silver.silver_trips(rows(spark, {}, {"tip_amount": "1.00"})))
    assert s.tip_amount == 1.0
    # zones 12 and 3 hash like 1 and 23 without a separator
    assert silver.silver_trips(rows(spark, {}, {"PULocationID": "12", "DOLocationID": "3"})).count() == 1
    # vendor text differs, so the trip ids differ although both parse to 1
    both = silver.silver_trips(rows(spark, {}, {"VendorID": "01"})).collect()
    assert len(both) == 2 and {r.vendor_id for r in both} == {1}


def test_strict_times_raise(spark):
    with pytest.raises(Exception):
        silver.silver_trips(rows(spark, {"tpep_pickup_datetime": "n/a"}),
                            strict_times=True).collect()
