"""Bronze to silver: typing, the trip key, repairs, filters and deduplication.

Two silver tables exist. ``silver_trips`` is built from the zone layout
(2016-2019) with lenient typing, caps, unknown-member defaults and one row
per trip. ``silver_trips_unified`` conforms both layouts (2009-2019) into one
shape, keeping every valid row and the GPS coordinates, with no caps,
defaults or deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, StringType, StructField, StructType,
                               TimestampType)

from taxilake.functions.codes import map_codes
from taxilake.functions.keys import as_hash_text, content_hash
from taxilake.functions.parsing import parse_time
from taxilake.operators import clean
from taxilake.operators.conform import (cast_columns, conform_schema, evaluate_once, typed,
                                        union_generations)
from taxilake.sources.layouts import GPS, ZONE

# Pickup years kept by each silver table.
SILVER_YEARS = (2016, 2019)
UNIFIED_YEARS = (2009, 2019)
# Caps applied after the repairs (inclusive); NULL fails.
SILVER_CAPS = {"trip_distance": (None, 200.0), "total_amount": (0.0, 1000.0)}
# Passenger counts kept; a missing count becomes one passenger.
PASSENGER_RANGE = (1, 6)
PASSENGER_DEFAULT = 1
# Unknown-member id for a missing vendor or payment.
UNKNOWN_CODE = -1
# Money columns whose negative values become NULL; the two surcharges pass.
NON_NEGATIVE_MONEY = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                      "total_amount")
# GPS-era payment text (trimmed, upper-cased) to payment code; the rest is 5.
GPS_PAYMENT_CODES = {"CREDIT": 1, "CREDIT CARD": 1, "CASH": 2, "NO CHARGE": 3, "DISPUTE": 4}
GPS_PAYMENT_OTHER = 5

# Zone layout: typed column -> (raw column, kind).
ZONE_TYPES = {
    "vendor_id": ("VendorID", "int"),
    "pickup_datetime": ("tpep_pickup_datetime", "timestamp"),
    "dropoff_datetime": ("tpep_dropoff_datetime", "timestamp"),
    "passenger_count": ("passenger_count", "int"),
    "trip_distance": ("trip_distance", "double"),
    "ratecode_id": ("RatecodeID", "int"),
    "store_and_fwd_flag": ("store_and_fwd_flag", "string"),
    "pu_location_id": ("PULocationID", "int"),
    "do_location_id": ("DOLocationID", "int"),
    "payment_type": ("payment_type", "int"),
    "fare_amount": ("fare_amount", "double"),
    "extra": ("extra", "double"),
    "mta_tax": ("mta_tax", "double"),
    "tip_amount": ("tip_amount", "double"),
    "tolls_amount": ("tolls_amount", "double"),
    "improvement_surcharge": ("improvement_surcharge", "double"),
    "total_amount": ("total_amount", "double"),
    "congestion_surcharge": ("congestion_surcharge", "double"),
}

# GPS layout: typed column -> (raw column, kind); payment text is mapped apart.
GPS_TYPES = {
    "vendor_id": ("vendor_id", "int"),
    "pickup_datetime": ("pickup_datetime", "timestamp"),
    "dropoff_datetime": ("dropoff_datetime", "timestamp"),
    "passenger_count": ("passenger_count", "int"),
    "trip_distance": ("trip_distance", "double"),
    "pickup_longitude": ("pickup_longitude", "double"),
    "pickup_latitude": ("pickup_latitude", "double"),
    "ratecode_id": ("rate_code", "int"),
    "store_and_fwd_flag": ("store_and_fwd_flag", "string"),
    "dropoff_longitude": ("dropoff_longitude", "double"),
    "dropoff_latitude": ("dropoff_latitude", "double"),
    "fare_amount": ("fare_amount", "double"),
    "extra": ("surcharge", "double"),
    "mta_tax": ("mta_tax", "double"),
    "tip_amount": ("tip_amount", "double"),
    "tolls_amount": ("tolls_amount", "double"),
    "total_amount": ("total_amount", "double"),
}

# Parts of the active trip key, in hash order: raw vendor text first.
TRIP_KEY_PARTS = ("pickup_datetime", "dropoff_datetime", "trip_distance", "payment_type",
                  "pu_location_id", "do_location_id", "total_amount")
# Parts of the unified trip key.
UNIFIED_KEY_PARTS = ("pickup_datetime", "dropoff_datetime", "trip_distance")

# What a refund shares with the charge it cancels; its total is the opposite.
REFUND_COLUMNS = ("vendor_id", "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "total_amount")

# Orders the lines of one trip; the first is the row that silver keeps.
LINE_RANK = "line_rank"

SILVER_COLUMNS = (
    "trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "trip_duration_min",
    "passenger_count", "trip_distance", "ratecode_id", "store_and_fwd_flag", "payment_type",
    "pu_location_id", "do_location_id", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "congestion_surcharge", "total_amount",
)

KIND_TYPES = {"int": IntegerType(), "double": DoubleType(), "timestamp": TimestampType(),
              "string": StringType()}

UNIFIED_SCHEMA = StructType([
    StructField("trip_id", StringType()), StructField("vendor_id", IntegerType()), StructField("schema_version", StringType()),
    StructField("pickup_datetime", TimestampType()), StructField("dropoff_datetime", TimestampType()),
    StructField("passenger_count", IntegerType()), StructField("trip_distance", DoubleType()),
    StructField("ratecode_id", IntegerType()), StructField("store_and_fwd_flag", StringType()),
    StructField("payment_type", IntegerType()), StructField("pu_location_id", IntegerType()),
    StructField("do_location_id", IntegerType()), StructField("pickup_longitude", DoubleType()),
    StructField("pickup_latitude", DoubleType()), StructField("dropoff_longitude", DoubleType()),
    StructField("dropoff_latitude", DoubleType()), StructField("fare_amount", DoubleType()),
    StructField("extra", DoubleType()), StructField("mta_tax", DoubleType()),
    StructField("tip_amount", DoubleType()), StructField("tolls_amount", DoubleType()),
    StructField("improvement_surcharge", DoubleType()),
    StructField("congestion_surcharge", DoubleType()), StructField("total_amount", DoubleType()),
])
SILVER_SCHEMA = StructType([
    StructField(c, KIND_TYPES[k], True) for c, k in (
        ("trip_id", "string"), ("vendor_id", "int"), ("pickup_datetime", "timestamp"),
        ("dropoff_datetime", "timestamp"), ("trip_duration_min", "double"),
        ("passenger_count", "int"), ("trip_distance", "double"), ("ratecode_id", "int"),
        ("store_and_fwd_flag", "string"), ("payment_type", "int"), ("pu_location_id", "int"),
        ("do_location_id", "int"), ("fare_amount", "double"), ("extra", "double"),
        ("mta_tax", "double"), ("tip_amount", "double"), ("tolls_amount", "double"),
        ("improvement_surcharge", "double"), ("congestion_surcharge", "double"),
        ("total_amount", "double"))
])
UNIFIED_COLUMNS = (
    "trip_id", "vendor_id", "schema_version", "pickup_datetime", "dropoff_datetime",
    "trip_duration_min", "passenger_count", "trip_distance", "ratecode_id",
    "store_and_fwd_flag", "payment_type", "pu_location_id", "do_location_id",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "total_amount",
)


# typing ------------------------------------------------------------------------

def typed_zone_trips(bronze_v2: DataFrame, strict_times: bool = False) -> DataFrame:
    """Rename and type zone-layout text; malformed values become NULL.

    ``vendor_raw`` keeps the raw vendor text, which the trip key hashes.
    With ``strict_times`` a present but malformed pickup or dropoff fails
    the job instead.
    """
    strict = ("pickup_datetime", "dropoff_datetime") if strict_times else ()
    return cast_columns(bronze_v2.withColumn("vendor_raw", F.col("VendorID")),
                        ZONE_TYPES, strict=strict, keep=("vendor_raw",))


def raw_trip_key(vendor_raw: str, parts: tuple[str, ...], types: dict) -> F.Column:
    """The trip's content hash: raw vendor text, then the typed ``parts``.

    ``parts`` name typed columns; ``types`` maps them to (raw column, kind),
    so the key can be computed straight from raw text, before any repair.
    """
    cols = [F.col(vendor_raw)]
    for p in parts:
        src, kind = types[p]
        value = typed(src, kind)
        # only times written as the hash wants them are valid, so their text serves as it is
        cols.append(F.when(value.isNotNull(), F.col(src)) if kind == "timestamp" else as_hash_text(value, KIND_TYPES[kind]))
    return content_hash(cols)


def trip_key_hash(bronze_v2: DataFrame) -> DataFrame:
    """Each raw zone-layout row with its 18 fields and its trip_id."""
    return bronze_v2.select(*ZONE.fields,
                            raw_trip_key("VendorID", TRIP_KEY_PARTS, ZONE_TYPES).alias("trip_id"))


def line_rank(fields: tuple[str, ...]) -> F.Column:
    """A number drawn from the raw text of a line, which orders lines that share a trip_id."""
    text = F.concat_ws("\x1f", *[F.coalesce(F.col(c), F.lit("\x1e")) for c in fields])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


# silver steps --------------------------------------------------------------------

def repair_measures(df: DataFrame) -> DataFrame:
    """Duration, passenger and money repairs shared by both silver tables."""
    repairs = {
        "trip_duration_min": clean.duration_minutes("pickup_datetime", "dropoff_datetime"),
        "passenger_count": clean.repair_range("passenger_count", *PASSENGER_RANGE,
                                              PASSENGER_DEFAULT).cast("int"),
        "trip_distance": clean.positive_or_null("trip_distance"),
    }
    repairs.update({c: clean.non_negative_or_null(c) for c in NON_NEGATIVE_MONEY})
    return df.withColumns(repairs)


def silver_candidates(bronze_v2: DataFrame, strict_times: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver steps 1-4: interval filter, repairs, caps and unknown defaults.

    The trip key is computed from values before any repair. The result has
    the silver columns, and the raw ones in ``keep``, but may hold a trip more than once.
    """
    keyed = bronze_v2.withColumn("trip_id", raw_trip_key("VendorID", TRIP_KEY_PARTS, ZONE_TYPES))
    if LINE_RANK in keep:
        keyed = keyed.withColumn(LINE_RANK, line_rank(ZONE.fields))
    typed = evaluate_once(cast_columns(
        keyed, ZONE_TYPES, keep=("trip_id", *keep),
        strict=("pickup_datetime", "dropoff_datetime") if strict_times else ()))
    valid = clean.filter_valid_interval(typed, "pickup_datetime", "dropoff_datetime",
                                        SILVER_YEARS)
    repaired = repair_measures(valid)
    capped = clean.filter_ranges(repaired, SILVER_CAPS)
    filled = clean.fill_unknown(capped, {"vendor_id": UNKNOWN_CODE,
                                         "payment_type": UNKNOWN_CODE})
    return filled.select(*SILVER_COLUMNS, *keep)


def one_line_per_trip(ranked: DataFrame) -> DataFrame:
    """Silver's rows: of the candidates that share a trip_id, the one whose raw line ranks first."""
    return clean.dedup_by_key(ranked, "trip_id", order=[LINE_RANK]).select(*SILVER_COLUMNS)


def silver_trips(bronze_v2: DataFrame, strict_times: bool = False) -> DataFrame:
    """One row per trip_id from the zone layout; the survivor is deterministic."""
    return one_line_per_trip(silver_candidates(bronze_v2, strict_times, keep=(LINE_RANK,)))


def silver_for_reports(bronze_v2: DataFrame) -> DataFrame:
    """The rows of ``silver_trips``, for queries that need few columns: no others are shuffled."""
    ranked = silver_candidates(bronze_v2, keep=(LINE_RANK,))
    return clean.pruned_dedup_by_key(ranked, "trip_id", LINE_RANK).select(*SILVER_COLUMNS)


def refund_lines(bronze_v2: DataFrame) -> DataFrame:
    """Valid trips with a negative total, which silver drops: one row per trip_id, unrepaired."""
    keyed = bronze_v2.withColumn("trip_id", raw_trip_key("VendorID", TRIP_KEY_PARTS, ZONE_TYPES))
    typed = evaluate_once(cast_columns(keyed, {c: ZONE_TYPES[c] for c in REFUND_COLUMNS}, keep=("trip_id",)))
    valid = clean.filter_valid_interval(typed, "pickup_datetime", "dropoff_datetime", SILVER_YEARS)
    return clean.dedup_by_key(valid.where(F.col("total_amount") < 0), "trip_id")


def malformed_time_counts(bronze_v2: DataFrame) -> DataFrame:
    """One row: per raw time column, present values that do not parse as a time."""
    return bronze_v2.agg(*[
        F.count_if(F.col(c).isNotNull() & parse_time(c).isNull()).alias(c)
        for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")])


# unified silver -------------------------------------------------------------------

def conform_gps(bronze_v1: DataFrame) -> DataFrame:
    """GPS layout in the unified shape: payment text mapped, zones NULL."""
    keyed = bronze_v1.withColumn("trip_id", raw_trip_key("vendor_id", UNIFIED_KEY_PARTS, GPS_TYPES))
    typed = cast_columns(keyed.withColumnRenamed("payment_type", "payment_text"),
                         GPS_TYPES, keep=("trip_id", "payment_text"))
    typed = typed.withColumn("payment_type",
                             map_codes(F.col("payment_text"), GPS_PAYMENT_CODES,
                                       GPS_PAYMENT_OTHER))
    return conform_schema(typed, UNIFIED_SCHEMA, constants={"schema_version": GPS.schema_version})


def conform_zone(bronze_v2: DataFrame) -> DataFrame:
    """Zone layout in the unified shape: coordinates NULL, payment parsed."""
    keyed = bronze_v2.withColumn("trip_id", raw_trip_key("VendorID", UNIFIED_KEY_PARTS, ZONE_TYPES))
    typed = cast_columns(keyed, ZONE_TYPES, keep=("trip_id",))
    return conform_schema(typed, UNIFIED_SCHEMA, constants={"schema_version": ZONE.schema_version})


def silver_trips_unified(bronze_v1: DataFrame, bronze_v2: DataFrame) -> DataFrame:
    """Both layouts, 2009-2019, conformed; repeats kept, no caps or defaults."""
    return repair_unified(union_generations(conform_gps(bronze_v1), conform_zone(bronze_v2)))


def conform_by_layout(lines: DataFrame, fields: str, layout: str) -> DataFrame:
    """Rows whose layout is told by a column, in the unified shape, in one pass.

    ``fields`` is an array of the raw texts in file order and ``layout`` the name of each row's
    layout. The text for each column is taken from where that layout has it, and then typed once.
    """
    is_gps = F.col(layout) == GPS.name
    at = {GPS.name: {t: GPS.fields.index(src) for t, (src, _) in GPS_TYPES.items()},
          ZONE.name: {t: ZONE.fields.index(src) for t, (src, _) in ZONE_TYPES.items()}}
    at[GPS.name]["payment_type"] = GPS.fields.index("payment_type")
    types = {**GPS_TYPES, **ZONE_TYPES}
    texts = {}
    for target in types:
        gps, zone = (F.col(fields)[at[name][target]] if target in at[name] else F.lit(None) for name in at)
        texts[target] = F.when(is_gps, gps).otherwise(zone)
    raw = lines.select(layout, *(t.alias(name) for name, t in texts.items()))
    typed_as = {name: (name, kind) for name, (_, kind) in types.items()}
    typed_rows = cast_columns(raw.withColumn("trip_id", raw_trip_key("vendor_id", UNIFIED_KEY_PARTS, typed_as))
                              .withColumn("payment_text", F.col("payment_type")),
                              typed_as, keep=("trip_id", "payment_text", layout))
    payment = F.when(is_gps, map_codes(F.col("payment_text"), GPS_PAYMENT_CODES, GPS_PAYMENT_OTHER)) \
        .otherwise(F.col("payment_type"))
    version = F.when(is_gps, GPS.schema_version).otherwise(ZONE.schema_version)
    return conform_schema(typed_rows.withColumns({"payment_type": payment, "schema_version": version}), UNIFIED_SCHEMA)


def repair_unified(trips: DataFrame) -> DataFrame:
    """The valid trips of ``trips``, which has the unified shape, repaired."""
    both = evaluate_once(trips)
    valid = clean.filter_valid_interval(both, "pickup_datetime", "dropoff_datetime",
                                        UNIFIED_YEARS)
    return repair_measures(valid).select(*UNIFIED_COLUMNS)
