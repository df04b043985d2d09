"""Reports over the trip fact and the star view.

Every report is a grouped aggregation whose partial aggregates combine
map-side, so a hot zone or month never reaches one task whole. Shares,
rankings and period-over-period changes are computed on the aggregated rows,
whose number is bounded by the grouping (months, zones, hours), not by trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.operators.star import broadcast_if_small
from taxilake.operators.summary import top_with_ties
from taxilake.session import state_root

# Implausibility thresholds of the outlier report.
MAX_TRIP_MINUTES = 240
MAX_TRIP_MPH = 80
# Documented measure ranges: (measure, low, low inclusive, high).
MEASURE_RANGES = (
    ("trip_distance", 0.0, False, 200.0),
    ("trip_duration_min", 0.0, False, None),
    ("tip_amount", 0.0, True, None),
    ("total_amount", 0.0, True, 1000.0),
)
# Quantile sketches: relative accuracy 1/QUANTILE_ACCURACY of the rank.
QUANTILE_ACCURACY = 10_000
# 2 ** 14 registers for each day's sketch of distinct trips.
DISTINCT_SKETCH_BITS = 14
# Dimension key sets up to this many keys are broadcast to the fact scan; the
# minute dimension holds at most about half a million keys per year.
KEY_BROADCAST_ROWS = 2_000_000


def _count():
    return F.count(F.lit(1)).alias("trips")


# Names joined from a dimension with one row per key depend on the key alone,
# so reports group by key and name together, which keeps the aggregation
# hash-based instead of picking a name per group.


def _ratio(num, den):
    return F.when(den != 0, num / den)


def _tip_payments(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Fact rows whose payment records tips (a semi join on a tiny dimension)."""
    tipped = payments.where(F.col("generates_tip")).select(F.col("payment_id"))
    return fact.join(F.broadcast(tipped), "payment_id", "left_semi")


def _tip_rate_aggs():
    return [F.count(F.lit(1)).alias("tipped_trips"), F.sum("tip_amount").alias("tip_total"),
            F.sum("total_amount").alias("amount_total")]


def _with_tip_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("tip_rate", _ratio(F.col("tip_total"), F.col("amount_total")))


def trips_by_year_time_of_day(star: DataFrame) -> DataFrame:
    return star.groupBy("year", "time_of_day").agg(
        _count(), F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_trip_distance"))


def tip_rate_by_month(star: DataFrame, payments: DataFrame) -> DataFrame:
    tipped = _tip_payments(star, payments)
    return _with_tip_rate(tipped.groupBy("year", "month").agg(*_tip_rate_aggs()))


def tip_rate_by_pickup_borough(star: DataFrame, payments: DataFrame) -> DataFrame:
    tipped = _tip_payments(star, payments)
    return _with_tip_rate(tipped.groupBy("pu_borough").agg(*_tip_rate_aggs()))


def borough_flow_matrix(star: DataFrame) -> DataFrame:
    return star.groupBy("pu_borough", "do_borough").agg(
        _count(), F.sum("total_amount").alias("revenue"),
        F.avg("trip_duration_min").alias("avg_trip_duration_min"))


def hourly_demand_profile(star: DataFrame) -> DataFrame:
    return star.groupBy("day_of_week", "hour").agg(
        _count(), F.avg("trip_duration_min").alias("avg_trip_duration_min"),
        F.avg("trip_distance").alias("avg_trip_distance"))


def rush_hour_share_by_month(star: DataFrame) -> DataFrame:
    return (star.groupBy("year", "month")
            .agg(_count(), F.count_if(F.col("is_rush_hour")).alias("rush_trips"))
            .withColumn("rush_share", F.col("rush_trips") / F.col("trips")))


def top_pickup_zones_by_month(star: DataFrame, k: int = 10) -> DataFrame:
    counts = star.groupBy("year", "month", "pu_location_id", "pu_zone_name").agg(_count())
    top = top_with_ties(counts, "trips", k, by=("year", "month"))
    return top.select("year", "month", "pu_location_id", "pu_zone_name", "trips", "rank")


def _share_within(df: DataFrame, by, col="trips", name="share") -> DataFrame:
    total = F.sum(col).over(Window.partitionBy(*by))
    return df.withColumn(name, F.col(col) / total)


def vendor_share_by_month(star: DataFrame) -> DataFrame:
    counts = star.groupBy("year", "month", "vendor_id", "vendor_name").agg(_count())
    return _share_within(counts, ("year", "month"))


def revenue_by_payment_year(star: DataFrame) -> DataFrame:
    return star.groupBy("year", "payment_id", "payment_code").agg(
        _count(),
        F.sum("total_amount").alias("revenue"), F.sum("tip_amount").alias("tips"),
        F.avg("total_amount").alias("avg_total"))


def airport_trips_summary(star: DataFrame, group: str = "Airports") -> DataFrame:
    pu = F.col("pu_region_group") == group
    do = F.col("do_region_group") == group
    return (star.where(pu | do).groupBy("year").agg(
        _count(), F.count_if(pu).alias("from_airport"), F.count_if(do).alias("to_airport"),
        F.avg("total_amount").alias("avg_total"),
        F.avg("trip_distance").alias("avg_trip_distance")))


def congestion_surcharge_by_month(star: DataFrame) -> DataFrame:
    return star.groupBy("year", "month").agg(
        _count(), F.count_if(F.col("congestion_surcharge") > 0).alias("charged_trips"),
        F.sum("congestion_surcharge").alias("surcharge_total"))


def speed_by_hour(star: DataFrame) -> DataFrame:
    return (star.groupBy("hour").agg(_count(), F.sum("trip_distance").alias("_d"),
                                     F.sum("trip_duration_min").alias("_m"))
            .select("hour", "trips", _ratio(F.col("_d"), F.col("_m") / 60).alias("avg_speed_mph")))


def weekend_vs_weekday_kpis(star: DataFrame) -> DataFrame:
    tip = F.col("generates_tip")
    agg = star.groupBy("is_weekend").agg(
        _count(), F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("trip_duration_min").alias("avg_trip_duration_min"),
        F.avg("total_amount").alias("avg_total"),
        F.sum(F.when(tip, F.col("tip_amount"))).alias("_tip"),
        F.sum(F.when(tip, F.col("total_amount"))).alias("_amt"))
    return agg.select("is_weekend", "trips", "avg_trip_distance", "avg_trip_duration_min",
                      "avg_total", _ratio(F.col("_tip"), F.col("_amt")).alias("card_tip_rate"))


def daily_kpis(fact_with_dates: DataFrame) -> DataFrame:
    """Daily figures; ``fact_with_dates`` carries ``date_only``."""
    return fact_with_dates.groupBy("date_only").agg(
        F.year("date_only").alias("year"), _count(),
        F.sum("passenger_count").cast("long").alias("passengers"),
        F.sum("trip_distance").alias("distance"), F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"))


def zone_daily_rolling_7d(fact_with_dates: DataFrame) -> DataFrame:
    daily = fact_with_dates.groupBy("pu_location_id", "date_only").agg(_count())
    day_no = F.datediff(F.col("date_only"), F.lit("1970-01-01"))
    w = (Window.partitionBy("pu_location_id").orderBy(day_no).rangeBetween(-6, 0))
    return daily.withColumn("trips_7d", F.sum("trips").over(w).cast("long"))


def borough_month_over_month(star: DataFrame) -> DataFrame:
    monthly = star.groupBy("pu_borough", "year", "month").agg(_count())
    idx = F.col("year") * 12 + F.col("month") - 1
    w = Window.partitionBy("pu_borough").orderBy(idx).rangeBetween(-1, -1)
    out = monthly.withColumn("prev_trips", F.sum("trips").over(w).cast("long"))
    return out.withColumn("pct_change",
                          _ratio(F.col("trips") - F.col("prev_trips"), F.col("prev_trips")))


def zone_year_over_year(fact: DataFrame) -> DataFrame:
    yearly = fact.groupBy("pu_location_id", "year").agg(_count())
    w = Window.partitionBy("pu_location_id").orderBy("year").rangeBetween(-1, -1)
    out = yearly.withColumn("prev_year_trips", F.sum("trips").over(w).cast("long"))
    return out.withColumn("growth", _ratio(F.col("trips"), F.col("prev_year_trips")) - 1)


def busiest_minutes(fact: DataFrame, k: int = 100) -> DataFrame:
    counts = fact.groupBy("datetime_id").agg(_count())
    return top_with_ties(counts, "trips", k).select("datetime_id", "trips", "rank")


def top_routes(fact: DataFrame, k: int = 20) -> DataFrame:
    counts = fact.groupBy("pu_location_id", "do_location_id").agg(
        _count(), F.avg("total_amount").alias("avg_total"))
    return top_with_ties(counts, "trips", k).select(
        "pu_location_id", "do_location_id", "trips", "avg_total", "rank")


def long_trip_outliers(fact: DataFrame, max_minutes: float = MAX_TRIP_MINUTES,
                       max_mph: float = MAX_TRIP_MPH) -> DataFrame:
    speed = F.col("trip_distance") / (F.col("trip_duration_min") / 60)
    out = fact.withColumn("speed_mph", speed)
    return out.where((F.col("trip_duration_min") > max_minutes) | (F.col("speed_mph") > max_mph)) \
        .select("fact_id", "datetime_id", "pu_location_id", "trip_distance",
                "trip_duration_min", "speed_mph", "total_amount")


def revenue_by_region_group_year(star: DataFrame) -> DataFrame:
    agg = star.groupBy("pu_region_group", "year").agg(
        _count(), F.sum("total_amount").alias("revenue"), F.sum("tip_amount").alias("tips"))
    return _share_within(agg, ("year",))


def passenger_mix_by_year(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("year", "passenger_count").agg(
        _count(), F.avg("total_amount").alias("avg_total"))
    return _share_within(agg, ("year",)).select("year", "passenger_count", "trips", "share",
                                                "avg_total")


def measure_range_check(fact: DataFrame) -> DataFrame:
    aggs = []
    for name, lo, lo_incl, hi in MEASURE_RANGES:
        c = F.col(name)
        inside = (c >= lo) if lo_incl else (c > lo)
        if hi is not None:
            inside = inside & (c <= hi)
        bad = c.isNull() | F.isnan(c) | ~inside
        aggs.append(F.struct(F.lit(name).alias("measure"),
                             F.count_if(bad).alias("out_of_range"),
                             F.max(F.when(~F.isnan(c), c)).alias("max_value")))
    return fact.agg(F.array(*aggs).alias("_r")).select(F.inline("_r"))


# approximate ------------------------------------------------------------------

def approx_total_quantiles_by_zone(fact: DataFrame) -> DataFrame:
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (fact.groupBy("pu_location_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("pu_location_id", "n", *[F.col("_q")[i].alias(n)
                                             for i, n in enumerate(("p50", "p90", "p99"))]))


def approx_duration_quantiles_by_hour(star: DataFrame) -> DataFrame:
    q = F.percentile_approx("trip_duration_min", [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    return (star.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("hour", "n", *[F.col("_q")[i].alias(n)
                                   for i, n in enumerate(("p25", "p50", "p75", "p95"))]))


def approx_distinct_trips_by_day(candidates: DataFrame) -> DataFrame:
    """Distinct trips per pickup day, from one sketch per day.

    The sketch counts a few hundred ids exactly and is within about two percent beyond,
    so quiet and busy days go the same way.
    """
    sketch = F.hll_sketch_agg("trip_id", F.lit(DISTINCT_SKETCH_BITS))
    return (candidates.groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("candidate_rows"),
                 F.hll_sketch_estimate(sketch).cast("long").alias("approx_trips")))


# keys -------------------------------------------------------------------------

def _fk_roles(vendors, payments, locations, times):
    return (
        ("datetime", "datetime_id", times, "datetime_id", None),
        ("vendor", "vendor_id", vendors, "vendor_id", -1),
        ("payment", "payment_id", payments, "payment_id", -1),
        ("pickup_zone", "pu_location_id", locations, "location_id", 264),
        ("dropoff_zone", "do_location_id", locations, "location_id", 264),
    )


def _with_found(fact: DataFrame, roles) -> DataFrame:
    """Flag, per role, whether the fact key finds a dimension row."""
    out = fact
    for i, (_, fk, dim, pk, _) in enumerate(roles):
        keys = (dim.where(F.col(pk).isNotNull()).select(F.col(pk).alias(f"_k{i}")).distinct()
                .withColumn(f"_f{i}", F.lit(True)))
        out = out.join(broadcast_if_small(keys, KEY_BROADCAST_ROWS),
                       F.col(fk) == F.col(f"_k{i}"), "left")
    return out


def unknown_member_usage(fact, vendors, payments, locations, times) -> DataFrame:
    roles = _fk_roles(vendors, payments, locations, times)
    flagged = _with_found(fact, roles)
    aggs = []
    for i, (role, fk, _, _, unknown) in enumerate(roles):
        unk = F.count_if(F.col(fk) == unknown) if unknown is not None else F.lit(0)
        aggs.append(F.struct(F.lit(role).alias("role"), unk.cast("long").alias("unknown_rows"),
                             F.count_if(F.col(f"_f{i}").isNull()).alias("orphan_rows"),
                             F.count(F.lit(1)).alias("total_rows")))
    return flagged.agg(F.array(*aggs).alias("_r")).select(F.inline("_r"))


def orphan_key_report(fact, vendors, payments, locations, times) -> DataFrame:
    roles = _fk_roles(vendors, payments, locations, times)
    parts = []
    for role, fk, dim, pk, _ in roles:
        keys = dim.where(F.col(pk).isNotNull()).select(F.col(pk).alias("_k")).distinct()
        orphans = (fact.where(F.col(fk).isNotNull())
                   .join(broadcast_if_small(keys, KEY_BROADCAST_ROWS), F.col(fk) == F.col("_k"),
                         "left_anti")
                   .groupBy(F.col(fk).cast("long").alias("key_value"))
                   .agg(F.count(F.lit(1)).alias("row_count")))
        parts.append(orphans.select(F.lit(role).alias("role"), "key_value", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# vendors ----------------------------------------------------------------------

def revenue_by_vendor_year(fact: DataFrame, vendors: DataFrame) -> DataFrame:
    """Trips, revenue and tips per vendor and year; unlisted vendor ids have no name."""
    sums = fact.groupBy("year", "vendor_id").agg(
        _count(), F.sum("total_amount").alias("revenue"), F.sum("tip_amount").alias("tips"))
    names = F.broadcast(vendors.select("vendor_id", "vendor_name"))  # a handful of fixed rows
    return (sums.join(names, "vendor_id", "left")
            .select("year", "vendor_id", "vendor_name", "trips", "revenue", "tips"))
