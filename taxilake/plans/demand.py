"""How many trips there are: days that look wrong, taxis occupied at once, and forecasts by zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.plans import silver
from taxilake.plans.pipeline import pipeline
from taxilake.plans.reports import MAX_TRIP_MINUTES
from taxilake.plans.warehouse import lasting_warehouse

DAY_SECONDS = 86400
WEEKS = 52  # a year in whole weeks, so that every weekday counts equally often


def calendar_days(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Every date from ``first`` to ``last`` as ``date_only``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date_only"))


# days ---------------------------------------------------------------------------------------

def unusual_days(trips: DataFrame, first: date, last: date) -> DataFrame:
    """Per date, its trips and the median of the same weekday's other dates within a year of it.

    Dates without trips count as 0. ``status`` is 'low' for no trips or under half of the median,
    'high' for over one and a half times it. Trips are counted once; each date then lends its
    count to the dates it is compared with.
    """
    counts = trips.groupBy(F.to_date("pickup_datetime").alias("date_only")).agg(F.count("*").alias("n"))
    days = calendar_days(trips.sparkSession, first, last).join(counts, "date_only", "left")
    lent = days.select("date_only", F.coalesce("n", F.lit(0)).alias("n"),
                       F.explode(F.sequence(F.lit(-WEEKS), F.lit(WEEKS))).alias("week"))
    own = F.col("week") == 0
    compared = lent.groupBy(F.date_add("date_only", F.col("week") * 7).alias("date_only")).agg(
        F.max(F.when(own, F.col("n"))).alias("trips"), F.median(F.when(~own, F.col("n"))).alias("usual_trips"))
    low = (F.col("trips") == 0) | (F.col("trips") < F.col("usual_trips") / 2)
    status = F.when(low, "low").when(F.col("trips") > F.col("usual_trips") * 1.5, "high").otherwise("normal")
    return compared.where("trips IS NOT NULL").withColumn("status", status)


def missing_and_doubled_days(spark: SparkSession, source_dir: str) -> DataFrame:
    years = silver.UNIFIED_YEARS
    return unusual_days(pipeline(spark, source_dir).unified, date(years[0], 1, 1), date(years[1], 12, 31))


# occupied taxis -----------------------------------------------------------------------------

def occupied_taxis(trips: DataFrame, max_minutes: float = MAX_TRIP_MINUTES) -> DataFrame:
    """Per date, the most trips under way at one moment, when that began, and the mean over the day.

    A trip is under way from its pickup up to, not at, its dropoff; one past midnight counts on
    both dates. Trips longer than ``max_minutes`` are left out. Starts and ends are added up by
    second before they are put in order, so a date has at most 86,401 rows however many trips.
    """
    start, end = F.unix_timestamp("pickup_datetime"), F.unix_timestamp("dropoff_datetime")
    number = lambda seconds: F.floor(seconds / DAY_SECONDS)
    pieces = (trips.where(F.col("trip_duration_min") <= max_minutes)
              .select(start.alias("start"), end.alias("end"), F.explode(F.sequence(number(start), number(end - 1))).alias("day"))
              .select("day", F.greatest(F.col("start") - F.col("day") * DAY_SECONDS, F.lit(0)).alias("start"),
                      F.least(F.col("end") - F.col("day") * DAY_SECONDS, F.lit(DAY_SECONDS)).alias("end")))
    change = lambda at, by: F.struct(F.col(at).alias("second"), F.lit(by).alias("change"))
    # a trip's seconds are the second of its end less that of its start
    moments = (pieces.select("day", F.inline(F.array(change("start", 1), change("end", -1))))
               .groupBy("day", "second").agg(F.sum("change").alias("change"), F.sum(-F.col("change") * F.col("second")).alias("busy")))
    under_way = F.sum("change").over(Window.partitionBy("day").orderBy("second"))
    peak = F.max(F.struct(F.col("under_way").alias("trips"), (-F.col("second")).alias("before")))
    return (moments.withColumn("under_way", under_way).groupBy("day").agg(peak.alias("peak"), F.sum("busy").alias("busy"))
            .select(F.date_from_unix_date(F.col("day").cast("int")).alias("date_only"), F.col("peak.trips").alias("peak_trips"),
                    F.timestamp_seconds(F.col("day") * DAY_SECONDS - F.col("peak.before")).alias("peak_start"),
                    (F.col("busy") / DAY_SECONDS).alias("mean_trips")))


def peak_occupied_taxis(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupied_taxis(pipeline(spark, source_dir).report_silver)


# forecast -----------------------------------------------------------------------------------

FORECAST_YEAR = 2019
#: Trips' worth of trust in the weekday shape that all zones share, against a zone's own.
SHARED_SHAPE = 50.0


def forecast_zones(daily: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Expected trips of every zone and date of ``year``, each month from the 52 weeks before it.

    ``daily`` has trips by ``pu_location_id`` and ``date_only``. A zone's level is its mean over
    those weeks. Its weekday shape is drawn towards that of all zones, the more so the fewer trips
    it has. Zones count that had a trip before ``year``.
    """
    spark = daily.sparkSession
    months = F.array(*(F.lit(date(year, m, 1)) for m in range(1, 13)))
    weekday = lambda: F.dayofweek("date_only").alias("weekday")
    learned = (daily.select("pu_location_id", "trips", "date_only", weekday(), F.explode(months).alias("month"))
               .where((F.col("date_only") < F.col("month")) & (F.col("date_only") >= F.date_sub("month", 7 * WEEKS)))
               .groupBy("month", "weekday", "pu_location_id").agg(F.sum("trips").alias("own")))
    level = learned.groupBy("month", "pu_location_id").agg(F.sum("own").alias("level"))
    shape = (learned.groupBy("month", "weekday").agg(F.sum("own").alias("n"))
             .select("month", "weekday", (F.col("n") / F.sum("n").over(Window.partitionBy("month"))).alias("share")))
    zones = daily.where(F.col("date_only") < F.lit(date(year, 1, 1))).select("pu_location_id").distinct()
    days = F.sequence(F.lit(date(year, 1, 1)), F.lit(date(year, 12, 31)))
    grid = zones.select("pu_location_id", F.explode(days).alias("date_only")).select(
        "*", weekday(), F.trunc("date_only", "month").alias("month"))
    known = lambda c: F.coalesce(F.col(c), F.lit(0))
    usual = known("level") * known("share")  # the weekday's trips in 52 weeks, were the zone like all others
    expected = F.when(usual > 0, usual * (known("own") + SHARED_SHAPE) / (usual + SHARED_SHAPE) / WEEKS).otherwise(F.lit(0.0))
    return (grid.join(level, ["month", "pu_location_id"], "left").join(shape, ["month", "weekday"], "left")
            .join(learned, ["month", "weekday", "pu_location_id"], "left")
            .select("pu_location_id", "date_only", expected.alias("expected_trips")))


def with_trips(days: DataFrame, daily: DataFrame, name: str, days_before: int = 0) -> DataFrame:
    """Add the zone's trips on each date, or so many days before it, to ``days``; 0 if none."""
    found = daily.select("pu_location_id", F.date_add("date_only", days_before).alias("date_only"), F.col("trips").alias(name))
    return days.join(found, ["pu_location_id", "date_only"], "left").fillna(0, [name])


def forecast_error(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """One row: the forecast's squared error, and that of repeating the trips of 364 days earlier."""
    squared = lambda c: F.sum(F.pow(F.col(c) - F.col("trips"), 2))
    return with_trips(forecast, daily, "year_before", 7 * WEEKS).agg(
        squared("expected_trips").alias("forecast_error"), squared("year_before").alias("year_before_error"))


def zone_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast and actual trips of every pickup zone and date; the errors are stored beside them."""
    wh = lasting_warehouse(spark, source_dir, "demand")
    daily = wh.stage(pipeline(spark, source_dir).fact_rows_with_dates().groupBy("pu_location_id", "date_only")
                     .agg(F.count("*").alias("trips")), "gold.zone_daily_trips")
    found = wh.stage(with_trips(forecast_zones(daily), daily, "trips")
                     .select("pu_location_id", "date_only", "trips", "expected_trips"), "gold.zone_forecast")
    wh.stage(forecast_error(found, daily), "quality.zone_forecast_error")
    wh.commit()
    return found
