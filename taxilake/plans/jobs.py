"""Runnable jobs: each takes a session and a source folder and returns a DataFrame.

The source folder holds the landed tables ``trips_zone``, ``trips_gps``,
``deliveries`` and ``zone_lookup`` as Parquet. Jobs that store tables write
them to a lakehouse under the session's shared checkpoint folder
(``spark.checkpoint.dir``). Jobs named for a table replace that table of the same source
folder; other jobs keep what they store in a sub-folder of their own per call.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators.quality import quality_report
from taxilake.operators.summary import layer_summary
from taxilake.plans import audits, bronze, gold, reports, silver, suites
from taxilake.plans.pipeline import Pipeline, Sources, pipeline
from taxilake.sources.lakehouse import Lakehouse, LastingLakehouse

log = logging.getLogger(__name__)

SILVER_LAYER = "silver"
GOLD_LAYER = "gold"
QUALITY_LAYER = "quality"
QUALITY_TABLE = "quality_results"


def _lake(spark: SparkSession) -> Lakehouse:
    return Lakehouse.in_state_root(spark)


def _tables(spark: SparkSession, source_dir: str) -> Lakehouse:
    return LastingLakehouse.of_source(spark, source_dir)


# bronze -------------------------------------------------------------------------

def gps_batches(lines: DataFrame) -> list[DataFrame]:
    """The GPS deliveries as two batches: 2009 files, then all later files."""
    first = F.col("source_file").startswith("gps/2009")
    return [lines.where(first), lines.where(~first)]


def bronze_gps_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return bronze.bronze_gps(_tables(spark, source_dir), gps_batches(src.gps_lines())).table


def bronze_zone_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return bronze.bronze_zones(_tables(spark, source_dir), src.zone_lines()).table


def bronze_layer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    lake = _lake(spark)
    v1 = bronze.bronze_gps(lake, gps_batches(src.gps_lines())).table
    v2 = bronze.bronze_zones(lake, src.zone_lines()).table
    return layer_summary({"bronze_v1": v1, "bronze_v2": v2})


def delivery_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze.delivery_header_check(Sources(spark, source_dir).deliveries())


def bronze_zone_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    held, _ = bronze.quarantine_zone_lines(_lake(spark), src.zone_lines(), src.deliveries())
    return held


def incremental_bronze_load(spark: SparkSession, source_dir: str,
                            runs: int = 4) -> DataFrame:
    """Load all deliveries in ``runs`` scheduled runs with rising cutoffs.

    Cutoffs split the landing times into equal steps; the last lies past
    every landing. Each run commits only files no earlier run committed.
    """
    src = Sources(spark, source_dir)
    lake = _lake(spark)
    deliveries = src.deliveries()
    span = deliveries.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    lines = {"zone": src.zone_lines(), "gps": src.gps_lines()}
    if span["lo"] is not None:
        step = (span["hi"] - span["lo"]) / runs
        for i in range(1, runs + 1):
            cutoff = span["hi"] if i == runs else span["lo"] + step * i
            bronze.incremental_load(lake, deliveries, lines, cutoff)
    return bronze.loaded_file_counts(lake, deliveries)


def schema_generation_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return audits.schema_generation_compare(src.gps_lines(), src.zone_lines())


def cast_failure_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return audits.cast_failure_profile(src.gps_lines(), src.zone_lines())


def vendor_code_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return audits.vendor_code_audit(src.gps_lines(), src.zone_lines())


def delivery_lag_report(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return audits.delivery_lag_report(src.deliveries(), src.zone_lines(), src.gps_lines())


def zone_layout_misbinding_report(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return audits.zone_layout_misbinding_report(src.zone_lines(),
                                                bronze.delivery_header_check(src.deliveries()))


def zone_lookup_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.zone_lookup_conflicts(Sources(spark, source_dir).zone_lookup())


def gps_payment_code_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.gps_payment_code_audit(Sources(spark, source_dir).gps_lines())


# silver -------------------------------------------------------------------------

def typed_zone_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline(spark, source_dir).typed_zone


def trip_key_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.trip_key_hash(pipeline(spark, source_dir).bronze_v2)


def build_silver(lake: Lakehouse, bronze_v2: DataFrame, strict_times: bool = False) -> DataFrame:
    """Overwrite ``silver.silver_trips`` and run its quality suite."""
    if strict_times:
        bad = silver.malformed_time_counts(bronze_v2).first()
        for col in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
            if bad[col]:
                raise ValueError(f"{bad[col]} malformed values in {col}; silver not written")
    stored = lake.write(silver.silver_trips(bronze_v2), SILVER_LAYER, "silver_trips")
    write_quality(lake, quality_report({"silver_trips": stored}, suites.SILVER_SUITE))
    return stored


def write_quality(lake: Lakehouse, report: DataFrame) -> DataFrame:
    """Append a suite's results to the quality results table; failures are reported."""
    stored = lake.write(report.withColumn("checked_at", F.current_timestamp()),
                        QUALITY_LAYER, QUALITY_TABLE, mode="append")
    return stored


def silver_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver from bronze v2 as landed."""
    lake = _tables(spark, source_dir)
    v2 = bronze.bronze_zones(lake, Sources(spark, source_dir).zone_lines()).table
    return build_silver(lake, v2.drop(*bronze.AUDIT_COLUMNS))


def silver_trips_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _tables(spark, source_dir)
    v2 = Sources(spark, source_dir).zone_lines().drop("source_file")
    return build_silver(lake, v2, strict_times=True)


def silver_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.silver_rejects(pipeline(spark, source_dir).bronze_v2)


def duplicate_trip_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_trip_report(pipeline(spark, source_dir).candidates)


def trip_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.trip_key_collisions(pipeline(spark, source_dir).bronze_v2)


def silver_trips_unified(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    lake = _tables(spark, source_dir)
    v1 = bronze.bronze_gps(lake, gps_batches(src.gps_lines())).table
    v2 = bronze.bronze_zones(lake, src.zone_lines()).table
    unified = silver.silver_trips_unified(v1.drop(*bronze.AUDIT_COLUMNS),
                                          v2.drop(*bronze.AUDIT_COLUMNS))
    stored = lake.write(unified, SILVER_LAYER, "silver_trips_unified")
    write_quality(lake, quality_report({"silver_trips_unified": stored}, suites.UNIFIED_SUITE))
    return stored


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _lake(spark)
    p = pipeline(spark, source_dir).store_silver(lake)
    return write_quality_report(lake, {"silver_trips": p.silver}, suites.SILVER_SUITE)


def write_quality_report(lake: Lakehouse, tables, suite) -> DataFrame:
    """Store a suite's results and return this run's only."""
    report = quality_report(tables, suite).checkpoint(eager=True)
    write_quality(lake, report)
    return report


def unified_silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline(spark, source_dir)
    lake = _lake(spark)
    stored = lake.write(p.unified, SILVER_LAYER, "silver_trips_unified")
    return write_quality_report(lake, {"silver_trips_unified": stored}, suites.UNIFIED_SUITE)


def unified_trips_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    u = pipeline(spark, source_dir).unified
    return (u.groupBy(F.year("pickup_datetime").alias("year"), "schema_version")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("trip_distance").alias("avg_trip_distance"),
                 F.avg("total_amount").alias("avg_total")))


def unified_payment_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    u = pipeline(spark, source_dir).unified
    counts = u.groupBy(F.year("pickup_datetime").alias("year"), "payment_type") \
        .agg(F.count(F.lit(1)).alias("trips"))
    return reports._share_within(counts, ("year",))


def gps_pickup_grid_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """GPS-era pickups per 0.01-degree cell, floored exactly on the raw decimal text.

    A coordinate too large for a cell number counts under a null cell.
    """
    from taxilake.functions.parsing import parse_decimal
    from taxilake.plans.silver import UNIFIED_YEARS
    from taxilake.operators.clean import filter_valid_interval
    from taxilake.operators.conform import cast_columns
    src = Sources(spark, source_dir)
    raw = src.gps_lines().drop("source_file")
    typed = cast_columns(raw, {"pickup_datetime": ("pickup_datetime", "timestamp"),
                               "dropoff_datetime": ("dropoff_datetime", "timestamp"),
                               "lon": ("pickup_longitude", "double"),
                               "lat": ("pickup_latitude", "double")},
                         keep=("pickup_longitude", "pickup_latitude"))
    valid = filter_valid_interval(typed, "pickup_datetime", "dropoff_datetime", UNIFIED_YEARS)
    lon, lat = F.col("lon"), F.col("lat")
    kept = valid.where(lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)
                       & ~((lon == 0) & (lat == 0)))
    dec_lon = parse_decimal("pickup_longitude", 30, 20)
    dec_lat = parse_decimal("pickup_latitude", 30, 20)
    cells = kept.select(F.year("pickup_datetime").alias("year"),
                        F.floor(dec_lon * 100).try_cast("int").alias("lon_cell"),
                        F.floor(dec_lat * 100).try_cast("int").alias("lat_cell"))
    return cells.groupBy("year", "lon_cell", "lat_cell").agg(F.count(F.lit(1)).alias("trips"))


def _merge(spark: SparkSession, source_dir: str, options) -> Lakehouse:
    """Merge all landed zone files batch by batch, then rerun (which merges nothing)."""
    from taxilake.plans import incremental
    src = Sources(spark, source_dir)
    lake = _lake(spark)
    lines, deliveries = src.zone_lines(), src.deliveries()
    incremental.merge_new_files(lake, lines, deliveries, options)
    incremental.merge_new_files(lake, lines, deliveries, options)
    return lake


def silver_trips_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    from taxilake.plans.incremental import MergeOptions
    lake = _merge(spark, source_dir, MergeOptions())
    return lake.read(SILVER_LAYER, "silver_trips").select(*silver.SILVER_COLUMNS)


def dim_datetime_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    from taxilake.plans.incremental import MergeOptions
    lake = _merge(spark, source_dir, MergeOptions(update_time_dimension=True))
    return lake.read(GOLD_LAYER, "dim_datetime").select(*gold.DIM_DATETIME_COLUMNS)


def fact_trips_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    from taxilake.plans.incremental import MergeOptions
    lake = _merge(spark, source_dir, MergeOptions(refresh_fact=True))
    return lake.read(GOLD_LAYER, "fact_trips").select(*gold.FACT_COLUMNS)


# gold ---------------------------------------------------------------------------

def dim_datetime(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _tables(spark, source_dir)
    dim = pipeline(spark, source_dir).dim_datetime
    return write_dim_datetime(lake, dim)


def write_dim_datetime(lake: Lakehouse, dim: DataFrame) -> DataFrame:
    """Year-partitioned, rows stored in ascending ``datetime_id`` order."""
    ordered = dim.orderBy("year", "datetime_id")
    stored = lake.write(ordered, GOLD_LAYER, "dim_datetime", partition_by=["year"])
    return stored.select(*gold.DIM_DATETIME_COLUMNS)


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _tables(spark, source_dir)
    dim = pipeline(spark, source_dir).dim_location
    return lake.write(dim.repartition(1).sortWithinPartitions("location_id"), GOLD_LAYER, "dim_location")


def write_fact(lake: Lakehouse, fact: DataFrame, mode: str = "overwrite",
               dynamic_partitions: bool = False) -> DataFrame:
    clustered = gold.clustered_for_write(fact)
    stored = lake.write(clustered, GOLD_LAYER, "fact_trips", mode=mode, partition_by=["year"],
                        dynamic_partitions=dynamic_partitions)
    return stored.select(*gold.FACT_COLUMNS)


def fact_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_fact(_tables(spark, source_dir), pipeline(spark, source_dir).fact)


def build_gold(lake: Lakehouse, p: Pipeline, s: DataFrame) -> dict:
    """Write all five gold tables from silver ``s``, in dependency order; return them as stored."""
    lake.ensure_namespace(GOLD_LAYER)
    out = {
        "dim_datetime": write_dim_datetime(lake, gold.dim_datetime(s)),
        "dim_vendor": lake.write(p.dim_vendor, GOLD_LAYER, "dim_vendor"),
        "dim_payment": lake.write(p.dim_payment, GOLD_LAYER, "dim_payment"),
        "dim_location": lake.write(p.dim_location.repartition(1).sortWithinPartitions("location_id"),
                                   GOLD_LAYER, "dim_location"),
    }
    out["fact_trips"] = write_fact(lake, gold.fact_trips(s))
    return out


def _row_counts(tables: dict) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _tables(spark, source_dir)
    p = pipeline(spark, source_dir)
    return _row_counts(build_gold(lake, p, lake.write(p.silver, SILVER_LAYER, "silver_trips")))


def star_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline(spark, source_dir).star


def gold_dimension_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _lake(spark)
    p = pipeline(spark, source_dir).store_silver(lake)
    return write_quality_report(lake, p.dims(), suites.DIMENSION_SUITE)


def fact_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact's suite: row-level checks in one scan, then uniqueness."""
    lake = _lake(spark)
    p = pipeline(spark, source_dir).store_silver(lake)
    tables = {"fact_trips": p.fact, **p.dims()}
    return write_quality_report(lake, tables, suites.FACT_SUITE)


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze, silver, unified silver and gold, then every declared suite."""
    src = Sources(spark, source_dir)
    p = Pipeline(src)
    lake = _tables(spark, source_dir)
    for layer in ("bronze", SILVER_LAYER, GOLD_LAYER):
        lake.ensure_namespace(layer)
    v1 = bronze.bronze_gps(lake, gps_batches(src.gps_lines())).table.drop(*bronze.AUDIT_COLUMNS)
    v2 = bronze.bronze_zones(lake, src.zone_lines()).table.drop(*bronze.AUDIT_COLUMNS)
    s = lake.write(silver.silver_trips(v2), SILVER_LAYER, "silver_trips")
    u = lake.write(silver.silver_trips_unified(v1, v2), SILVER_LAYER, "silver_trips_unified")
    g = build_gold(lake, p, s)
    write_quality_report(lake, {"silver_trips": s}, suites.SILVER_SUITE)
    write_quality_report(lake, {"silver_trips_unified": u}, suites.UNIFIED_SUITE)
    dims = {k: g[k] for k in ("dim_datetime", "dim_vendor", "dim_payment", "dim_location")}
    write_quality_report(lake, dims, suites.DIMENSION_SUITE)
    write_quality_report(lake, {"fact_trips": g["fact_trips"], **dims}, suites.FACT_SUITE)
    tables = {"bronze_v1": lake.read("bronze", "bronze_v1"),
              "bronze_v2": lake.read("bronze", "bronze_v2"),
              "silver_trips": s, "silver_trips_unified": u, **g}
    return _row_counts(tables)


# reports over the star ----------------------------------------------------------

def _star(spark, source_dir) -> tuple[Pipeline, DataFrame]:
    p = pipeline(spark, source_dir)
    return p, p.star_rows


def trips_by_year_time_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.trips_by_year_time_of_day(_star(spark, source_dir)[1])


def tip_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    p, star = _star(spark, source_dir)
    return reports.tip_rate_by_month(star, p.dim_payment)


def tip_rate_by_pickup_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    p, star = _star(spark, source_dir)
    return reports.tip_rate_by_pickup_borough(star, p.dim_payment)


def borough_flow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.borough_flow_matrix(_star(spark, source_dir)[1])


def hourly_demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hourly_demand_profile(_star(spark, source_dir)[1])


def rush_hour_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rush_hour_share_by_month(_star(spark, source_dir)[1])


def top_pickup_zones_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_pickup_zones_by_month(_star(spark, source_dir)[1])


def vendor_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.vendor_share_by_month(_star(spark, source_dir)[1])


def revenue_by_payment_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_payment_year(_star(spark, source_dir)[1])


def revenue_by_vendor_year(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline(spark, source_dir)
    return reports.revenue_by_vendor_year(p.fact_rows, p.dim_vendor)


def airport_trips_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airport_trips_summary(_star(spark, source_dir)[1])


def congestion_surcharge_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.congestion_surcharge_by_month(_star(spark, source_dir)[1])


def speed_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.speed_by_hour(_star(spark, source_dir)[1])


def weekend_vs_weekday_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekend_vs_weekday_kpis(_star(spark, source_dir)[1])


def borough_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.borough_month_over_month(_star(spark, source_dir)[1])


def revenue_by_region_group_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_region_group_year(_star(spark, source_dir)[1])


def approx_duration_quantiles_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_duration_quantiles_by_hour(_star(spark, source_dir)[1])


# reports over the fact -------------------------------------------------------------

def daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily key figures, stored partitioned by year (overwritten on rerun)."""
    daily = reports.daily_kpis(pipeline(spark, source_dir).fact_rows_with_dates())
    stored = _tables(spark, source_dir).write(daily, GOLD_LAYER, "daily_kpis", partition_by=["year"])
    return stored.select("date_only", "year", "trips", "passengers", "distance", "revenue", "tips")


def zone_daily_rolling_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.zone_daily_rolling_7d(pipeline(spark, source_dir).fact_rows_with_dates())


def zone_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.zone_year_over_year(pipeline(spark, source_dir).fact_rows)


def busiest_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.busiest_minutes(pipeline(spark, source_dir).fact_rows)


def top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_routes(pipeline(spark, source_dir).fact_rows)


def long_trip_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.long_trip_outliers(pipeline(spark, source_dir).fact)


def passenger_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.passenger_mix_by_year(pipeline(spark, source_dir).fact_rows)


def measure_range_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.measure_range_check(pipeline(spark, source_dir).fact_rows)


def approx_total_quantiles_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_total_quantiles_by_zone(pipeline(spark, source_dir).fact_rows)


def approx_distinct_trips_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_trips_by_day(pipeline(spark, source_dir).candidates)


def unknown_member_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline(spark, source_dir).store_silver(_lake(spark))
    return reports.unknown_member_usage(p.fact_rows, p.dim_vendor, p.dim_payment,
                                        p.dim_location, p.dim_datetime)


def orphan_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline(spark, source_dir).store_silver(_lake(spark))
    return reports.orphan_key_report(p.fact_rows, p.dim_vendor, p.dim_payment,
                                     p.dim_location, p.dim_datetime)


def trip_funnel_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per typed pickup year: raw rows, silver rows and fact rows."""
    p = pipeline(spark, source_dir).store_silver(_lake(spark))
    b = p.typed_zone.groupBy(F.year("pickup_datetime").alias("year")) \
        .agg(F.count(F.lit(1)).alias("bronze_rows"))
    s = p.silver.groupBy(F.year("pickup_datetime").alias("year")) \
        .agg(F.count(F.lit(1)).alias("silver_rows"))
    f = p.fact_rows.groupBy("year").agg(F.count(F.lit(1)).alias("fact_rows"))
    out = b.join(s, b["year"].eqNullSafe(s["year"]), "left").drop(s["year"])
    out = out.join(f, out["year"].eqNullSafe(f["year"]), "left").drop(f["year"])
    return out.select("year", "bronze_rows",
                      F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"),
                      F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"))


def entry_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The headline report: trips and revenue by pickup year and time of day."""
    return trips_by_year_time_of_day(spark, source_dir)

