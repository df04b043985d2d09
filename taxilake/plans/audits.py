"""Audits of the raw deliveries and of the rows the pipeline removes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.functions import parsing
from taxilake.functions.codes import map_codes
from taxilake.operators.conform import typed
from taxilake.plans import silver as S
from taxilake.sources.layouts import GPS, ZONE, Layout

# A whole number as inference takes it: no plus sign.
PLAIN_INTEGER = r"^-?[0-9]+\z"


def schema_generation_compare(gps_lines: DataFrame, zone_lines: DataFrame) -> DataFrame:
    """Per field position: both layouts' names and the narrowest type of their values.

    One aggregation per table: for each column, counts of non-NULL values and
    of those fitting each candidate type (every integer is also a decimal), each
    predicate evaluated once per value.
    """
    def kinds(df: DataFrame, layout: Layout) -> DataFrame:
        aggs = []
        for pos, name in enumerate(layout.fields, start=1):
            v = F.col(name)
            is_int = v.rlike(PLAIN_INTEGER) & v.try_cast("int").isNotNull()
            is_time = v.rlike(parsing.TIME_PATTERN) & \
                F.try_to_timestamp(v, F.lit(parsing.TIME_FORMAT)).isNotNull()
            aggs.append(F.struct(
                F.lit(pos).alias("position"),
                F.count(v).alias("n"),
                F.count_if(is_int).alias("n_int"),
                F.count_if(v.rlike(parsing.DECIMAL_PATTERN)).alias("n_double"),
                F.count_if(is_time).alias("n_ts")))
        stats = df.agg(F.array(*aggs).alias("_s")).select(F.inline("_s"))
        n = F.col("n")
        kind = (F.when(n == 0, "string").when(F.col("n_int") == n, "int")
                .when(F.col("n_double") == n, "double").when(F.col("n_ts") == n, "timestamp")
                .otherwise("string"))
        return stats.select("position", kind.alias("type"))

    names = gps_lines.sparkSession.createDataFrame(
        [(i + 1, a, b) for i, (a, b) in enumerate(zip(GPS.fields, ZONE.fields))],
        "position int, v1_name string, v2_name string")
    v1 = kinds(gps_lines, GPS).withColumnRenamed("type", "v1_type")
    v2 = kinds(zone_lines, ZONE).withColumnRenamed("type", "v2_type")
    return (names.join(v1, "position").join(v2, "position")
            .withColumn("same_type", F.col("v1_type") == F.col("v2_type"))
            .select("position", "v1_name", "v2_name", "v1_type", "v2_type", "same_type"))


def cast_failure_profile(gps_lines: DataFrame, zone_lines: DataFrame) -> DataFrame:
    """Per raw column of both layouts: present values and those that fail to parse.

    Text columns (the flag, and the GPS payment text, which is mapped) are left out.
    """
    def profile(df: DataFrame, table: str, types: dict) -> DataFrame:
        aggs = []
        for _, (src, kind) in types.items():
            if kind == "string":
                continue
            v = F.col(src)
            aggs.append(F.struct(F.lit(table).alias("table_name"), F.lit(src).alias("column_name"),
                                 F.count(v).alias("non_null_values"),
                                 F.count_if(v.isNotNull() & typed(src, kind).isNull())
                                 .alias("parse_failures")))
        return df.agg(F.array(*aggs).alias("_p")).select(F.inline("_p"))

    return profile(gps_lines, "trips_gps", S.GPS_TYPES).unionByName(
        profile(zone_lines, "trips_zone", S.ZONE_TYPES))


def vendor_code_audit(gps_lines: DataFrame, zone_lines: DataFrame) -> DataFrame:
    """Raw vendor values, exactly as stored, that are present but not integers."""
    def failing(df: DataFrame, table: str, col: str) -> DataFrame:
        v = F.col(col)
        return (df.where(v.isNotNull() & parsing.parse_int(v).isNull())
                .groupBy(v.alias("vendor_raw")).agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(table).alias("table_name"), "vendor_raw", "row_count"))

    return failing(gps_lines, "trips_gps", "vendor_id").unionByName(
        failing(zone_lines, "trips_zone", "VendorID"))


def gps_payment_code_audit(gps_lines: DataFrame) -> DataFrame:
    """Each normalised GPS payment text with its code and row count."""
    text = F.upper(F.trim("payment_type"))
    return (gps_lines.groupBy(text.alias("payment_text"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("payment_text",
                    map_codes(F.col("payment_text"), S.GPS_PAYMENT_CODES, S.GPS_PAYMENT_OTHER)
                    .alias("payment_code"), "row_count"))


def delivery_lag_report(deliveries: DataFrame, zone_lines: DataFrame,
                        gps_lines: DataFrame) -> DataFrame:
    """Per delivered file: its rows, pickup range and days from last pickup to landing."""
    def per_file(df: DataFrame, folder: str, col: str) -> DataFrame:
        t = parsing.parse_time(col)
        return (df.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"),
                                              F.min(t).alias("min_pickup"),
                                              F.max(t).alias("max_pickup"))
                .withColumn("folder", F.lit(folder)))

    stats = per_file(zone_lines, "zone", "tpep_pickup_datetime").unionByName(
        per_file(gps_lines, "gps", "pickup_datetime"))
    out = deliveries.join(stats, ["source_file", "folder"], "left")
    lag_secs = F.unix_timestamp("landed_at") - F.unix_timestamp("max_pickup")
    return out.select(
        "source_file", "folder", "landed_at",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        "min_pickup", "max_pickup",
        F.when(F.col("max_pickup").isNotNull(), F.floor(lag_secs / 86400)).cast("int")
        .alias("lag_days"))


def zone_lookup_conflicts(zones: DataFrame) -> DataFrame:
    """Parsed zone ids defined by more than one lookup row."""
    rows = zones.where(F.col("LocationID").isNotNull()).select(
        parsing.parse_int("LocationID").alias("location_id"), F.trim("Zone").alias("zone"))
    return (rows.groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("zone").alias("distinct_zone_names"))
            .where(F.col("row_count") > 1))


REJECT_REASONS = ("missing_time", "dropoff_not_after_pickup", "year_out_of_range",
                  "distance_out_of_range", "total_out_of_range", "duplicate")


def silver_rejects(bronze_v2: DataFrame) -> DataFrame:
    """Bronze v2 rows that do not reach silver, by the first rule that removes them."""
    t = S.typed_zone_trips(bronze_v2)
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    dist = F.col("trip_distance")
    total = F.col("total_amount")
    rep_dist = F.when(dist > 0, dist)
    rep_total = F.when(total >= 0, total)
    reason = (F.when(p.isNull() | d.isNull(), "missing_time")
              .when(~(d > p), "dropoff_not_after_pickup")
              .when(~F.year(p).between(*S.SILVER_YEARS), "year_out_of_range")
              .when(rep_dist.isNull() | ~(rep_dist <= S.SILVER_CAPS["trip_distance"][1]),
                    "distance_out_of_range")
              .when(rep_total.isNull() | ~rep_total.between(*S.SILVER_CAPS["total_amount"]),
                    "total_out_of_range"))
    filtered = t.select(reason.alias("reason")).where(F.col("reason").isNotNull()) \
        .groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))
    cand = S.silver_candidates(bronze_v2)
    dup = cand.groupBy("trip_id").agg(F.count(F.lit(1)).alias("n")) \
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("row_count")) \
        .select(F.lit("duplicate").alias("reason"), "row_count")
    reasons = bronze_v2.sparkSession.createDataFrame(
        [(i, r) for i, r in enumerate(REJECT_REASONS)], "ord int, reason string")
    counts = filtered.unionByName(dup)
    return (reasons.join(F.broadcast(counts), "reason", "left")
            .select("reason", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                    "ord").orderBy("ord").drop("ord"))


def duplicate_trip_report(candidates: DataFrame) -> DataFrame:
    """Trips with two or more silver candidates: how many, and how many differ.

    Two aggregations instead of collecting a trip's rows: first per distinct
    row (NULL equals NULL and NaN equals NaN in grouping), then per trip.
    """
    per_row = candidates.groupBy(*candidates.columns).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("trip_id")
            .agg(F.sum("n").cast("long").alias("candidate_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("candidate_rows") >= 2))


def trip_key_collisions(bronze_v2: DataFrame) -> DataFrame:
    """Trip ids shared by different tuples of hashed parts."""
    from taxilake.functions.keys import as_hash_text
    parts = [F.coalesce(F.col("VendorID"), F.lit(""))]
    for p in S.TRIP_KEY_PARTS:
        src, kind = S.ZONE_TYPES[p]
        parts.append(F.coalesce(as_hash_text(typed(src, kind), S.KIND_TYPES[kind]), F.lit("")))
    keyed = bronze_v2.select(S.raw_trip_key("VendorID", S.TRIP_KEY_PARTS, S.ZONE_TYPES)
                             .alias("trip_id"), F.array(*parts).alias("_parts"))
    per_tuple = keyed.groupBy("trip_id", "_parts").agg(F.count(F.lit(1)).alias("n"))
    return (per_tuple.groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("long").alias("row_count"))
            .where(F.col("variants") >= 2))


def zone_layout_misbinding_report(zone_lines: DataFrame, header_checks: DataFrame) -> DataFrame:
    """Per zone-folder file, how many lines hold coordinates where zones and payments belong.

    Such lines come from files of the older layout that were bound by position.
    """
    def coordinate(name: str):
        number = parsing.parse_double(name)
        return F.coalesce(parsing.parse_int(name).isNull() & ~F.trim(name).rlike(parsing.INTEGER_PATTERN)
                          & ~F.isnan(number) & number.between(-180, 180), F.lit(False))

    misbound = coordinate("PULocationID") | coordinate("DOLocationID") | coordinate("payment_type")
    lines = zone_lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("line_count"),
                                                  F.count_if(misbound).alias("misbound_lines"))
    checks = header_checks.select("source_file", "folder", "header_ok")
    count = F.coalesce("line_count", F.lit(0))
    bad = F.coalesce("misbound_lines", F.lit(0))
    listed = checks.join(lines, "source_file", "full").where(
        F.col("line_count").isNotNull() | (F.col("folder") == ZONE.folder))
    return listed.select(
        "source_file", "header_ok", count.alias("line_count"), bad.alias("misbound_lines"),
        F.when(count > 0, bad / count).alias("misbound_share"))
