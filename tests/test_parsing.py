"""Text that only nearly reads as a number or a time gives no value."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from taxilake.functions.parsing import parse_double, parse_int, parse_time
from taxilake.plans.reports import approx_distinct_trips_by_day
from taxilake.plans.silver import raw_trip_key
from taxilake.session import configure_session


def test_a_final_newline_is_no_part_of_a_value(spark):
    rows = spark.createDataFrame(
        [("12\n", "1.5\n", "2019-03-04 08:15:30\n"), (" 12 ", " 1.5", "2019-03-04 08:15:30")],
        "i string, d string, t string")
    bad, good = rows.select(parse_int("i"), parse_double("d"), parse_time("t")).collect()
    assert tuple(bad) == (None, None, None)
    assert good[0] == 12 and good[1] == 1.5 and good[2] is not None


def test_distinct_trips_are_close_on_quiet_and_busy_days(spark):
    sizes = {1: 10, 2: 1_000, 3: 100_000}
    days = None
    for day, n in sizes.items():
        part = spark.range(n).selectExpr("md5(cast(id as string)) AS trip_id",
                                         f"timestamp'2019-03-0{day} 10:00:00' AS pickup_datetime")
        days = part if days is None else days.union(part)
    for r in approx_distinct_trips_by_day(days.union(days)).collect():
        n = sizes[r.pickup_date.day]
        assert r.candidate_rows == 2 * n
        assert abs(r.approx_trips - n) <= 0.05 * n


def test_times_are_read_and_hashed_as_the_calendar_has_them(spark):
    texts = ["2016-02-29 23:59:59", "2017-02-29 00:00:00", "2016-01-01 24:00:00", "2016-01-01 00:00:60", "0000-00-00 00:00:00",
             "2016-01-01 00:00:00.5", " 2016-01-01 00:00:00", "2016-1-1 00:00:00", None]
    rows = configure_session(spark).createDataFrame([(t,) for t in texts], "t string")
    key = raw_trip_key("t", ("at",), {"at": ("t", "timestamp")})
    got = rows.select(F.date_format(parse_time("t"), "yyyy-MM-dd HH:mm:ss"), key).collect()
    valid = [texts[0]] + [None] * 8
    assert [r[0] for r in got] == valid
    assert [r[1] for r in got] == [hashlib.md5(((t or "") + (v or "")).encode()).hexdigest() for t, v in zip(texts, valid)]


def test_long_generated_methods_are_cut_where_the_jvm_stops_compiling(spark):
    assert configure_session(spark).conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"
