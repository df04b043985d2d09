"""Reference SQL (DuckDB dialect) stating what the main queries return.

Each constant is one standalone query over views named after the landed
tables (``trips_zone``, ``trips_gps``, ``deliveries``, ``zone_lookup``). The
tests run them in DuckDB and compare with the Spark jobs. The shared steps
(typing, the trip key, silver, the dimensions and the fact) are written once
as CTE text and prefixed to each query.

Silver keeps, per trip_id, the row whose raw line has the smallest MD5, which
is the survivor the Spark job picks.
"""

from __future__ import annotations

from taxilake.sources.layouts import ZONE

_INT = r"[+-]?[0-9]+"
_DEC = r"([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN)"
_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _int(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}, ' '), '{_INT}') "
            f"THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END")


def _dbl(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}, ' '), '{_DEC}') "
            f"THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END")


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{_TS}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")


def _dtext(v: str) -> str:
    """A double as Java writes it: plain below 1e7, d.dddE<exp> from 1e7."""
    digits = f"rtrim(ltrim(replace(CAST(abs({v}) AS VARCHAR), '.', ''), '0'), '0')"
    exp = f"(strpos(CAST(abs({v}) AS VARCHAR), '.') - 2)"
    sci = (f"(CASE WHEN {v} < 0 THEN '-' ELSE '' END) || left({digits}, 1) || '.' || "
           f"(CASE WHEN length({digits}) > 1 THEN substr({digits}, 2) ELSE '0' END) || "
           f"'E' || CAST({exp} AS VARCHAR)")
    return (f"CASE WHEN isnan({v}) THEN 'NaN' WHEN abs({v}) >= 1e7 THEN {sci} "
            f"ELSE CAST({v} AS VARCHAR) END")


def _ttext(v: str) -> str:
    return f"strftime({v}, '%Y-%m-%d %H:%M:%S')"


_LINE = ", ".join(f"coalesce({c}, chr(30))" for c in ZONE.fields)

_TYPED = f"""
typed AS (
  SELECT
    md5(concat_ws(chr(31), {_LINE})) AS line_hash,
    VendorID AS vendor_raw,
    {_int('VendorID')} AS vendor_id,
    {_ts('tpep_pickup_datetime')} AS pickup_datetime,
    {_ts('tpep_dropoff_datetime')} AS dropoff_datetime,
    {_int('passenger_count')} AS passenger_count,
    {_dbl('trip_distance')} AS trip_distance,
    {_int('RatecodeID')} AS ratecode_id,
    store_and_fwd_flag,
    {_int('PULocationID')} AS pu_location_id,
    {_int('DOLocationID')} AS do_location_id,
    {_int('payment_type')} AS payment_type,
    {_dbl('fare_amount')} AS fare_amount,
    {_dbl('extra')} AS extra,
    {_dbl('mta_tax')} AS mta_tax,
    {_dbl('tip_amount')} AS tip_amount,
    {_dbl('tolls_amount')} AS tolls_amount,
    {_dbl('improvement_surcharge')} AS improvement_surcharge,
    {_dbl('total_amount')} AS total_amount,
    {_dbl('congestion_surcharge')} AS congestion_surcharge
  FROM trips_zone
)"""

_KEYED = f"""
keyed AS (
  SELECT md5(coalesce(vendor_raw, '') || coalesce({_ttext('pickup_datetime')}, '')
             || coalesce({_ttext('dropoff_datetime')}, '') || coalesce({_dtext('trip_distance')}, '')
             || coalesce(CAST(payment_type AS VARCHAR), '') || coalesce(CAST(pu_location_id AS VARCHAR), '')
             || coalesce(CAST(do_location_id AS VARCHAR), '') || coalesce({_dtext('total_amount')}, ''))
           AS trip_id, *
  FROM typed
)"""

_SILVER_COLS = ("vendor_id, pickup_datetime, dropoff_datetime, trip_duration_min, passenger_count, "
                "trip_distance, ratecode_id, store_and_fwd_flag, payment_type, pu_location_id, "
                "do_location_id, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
                "improvement_surcharge, congestion_surcharge, total_amount")

_SILVER = f"""
candidates AS (
  SELECT line_hash, trip_id, coalesce(vendor_id, -1) AS vendor_id, pickup_datetime, dropoff_datetime,
    round((epoch(dropoff_datetime) - epoch(pickup_datetime)) / 60.0, 2) AS trip_duration_min,
    CASE WHEN passenger_count IS NULL THEN 1 WHEN passenger_count BETWEEN 1 AND 6
         THEN passenger_count END AS passenger_count,
    CASE WHEN trip_distance > 0 THEN trip_distance END AS trip_distance,
    ratecode_id, store_and_fwd_flag, coalesce(payment_type, -1) AS payment_type,
    pu_location_id, do_location_id,
    CASE WHEN fare_amount >= 0 THEN fare_amount END AS fare_amount,
    CASE WHEN extra >= 0 THEN extra END AS extra,
    CASE WHEN mta_tax >= 0 THEN mta_tax END AS mta_tax,
    CASE WHEN tip_amount >= 0 THEN tip_amount END AS tip_amount,
    CASE WHEN tolls_amount >= 0 THEN tolls_amount END AS tolls_amount,
    improvement_surcharge, congestion_surcharge,
    CASE WHEN total_amount >= 0 THEN total_amount END AS total_amount
  FROM keyed
  WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND dropoff_datetime > pickup_datetime AND year(pickup_datetime) BETWEEN 2016 AND 2019
    AND CASE WHEN trip_distance > 0 THEN trip_distance END <= 200
    AND CASE WHEN total_amount >= 0 THEN total_amount END BETWEEN 0 AND 1000
),
silver AS (
  SELECT trip_id, {_SILVER_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY line_hash) AS rn FROM candidates
  ) WHERE rn = 1
)"""

_DIMS = """
dim_datetime AS (
  SELECT CAST(strftime(m, '%Y%m%d%H%M') AS BIGINT) AS datetime_id, m AS pickup_datetime,
    CAST(year(m) AS INTEGER) AS year, CAST(quarter(m) AS INTEGER) AS quarter,
    CAST(month(m) AS INTEGER) AS month, monthname(m) AS month_name,
    CAST(day(m) AS INTEGER) AS day, CAST(hour(m) AS INTEGER) AS hour,
    CAST(minute(m) AS INTEGER) AS minute, CAST(dayofweek(m) + 1 AS INTEGER) AS day_of_week,
    dayname(m) AS day_name, dayofweek(m) IN (0, 6) AS is_weekend,
    hour(m) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour,
    CASE WHEN hour(m) BETWEEN 0 AND 5 THEN 'madrugada' WHEN hour(m) BETWEEN 6 AND 11 THEN 'mañana'
         WHEN hour(m) BETWEEN 12 AND 17 THEN 'tarde' ELSE 'noche' END AS time_of_day,
    CAST(m AS DATE) AS date_only
  FROM (SELECT DISTINCT date_trunc('minute', pickup_datetime) AS m FROM silver
        WHERE pickup_datetime IS NOT NULL)
),
dim_location AS (
  SELECT CASE WHEN regexp_full_match(trim(LocationID, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(LocationID, ' ') AS INTEGER) END AS location_id,
    trim(Zone, ' ') AS zone_name, trim(Borough, ' ') AS borough,
    trim(service_zone, ' ') AS service_zone,
    CASE WHEN trim(Borough, ' ') = 'Manhattan' THEN 'Manhattan'
         WHEN trim(Borough, ' ') IN ('Brooklyn', 'Queens', 'Bronx', 'Staten Island') THEN 'Outer Boroughs'
         WHEN trim(Borough, ' ') = 'EWR' THEN 'Airports' ELSE 'Desconocido' END AS region_group
  FROM zone_lookup WHERE LocationID IS NOT NULL
),
loc1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id
      ORDER BY zone_name NULLS FIRST, borough NULLS FIRST, region_group NULLS FIRST) AS rn
    FROM dim_location WHERE location_id IS NOT NULL) WHERE rn = 1
),
dim_vendor AS (
  SELECT * FROM (VALUES (-1, 'Desconocido'), (1, 'Creative Mobile Technologies'),
    (2, 'VeriFone Inc.'), (3, 'Otro proveedor A'), (4, 'Otro proveedor B')) v(vendor_id, vendor_name)
),
dim_payment AS (
  SELECT * FROM (VALUES (-1, 'UNK', false), (1, 'CRD', true), (2, 'CSH', false),
    (3, 'NOC', false), (4, 'DIS', false), (5, 'OTH', false)) p(payment_id, payment_code, generates_tip)
),
fact AS (
  SELECT row_number() OVER (ORDER BY pickup_datetime, trip_id) AS fact_id,
    CAST(strftime(pickup_datetime, '%Y%m%d%H%M') AS BIGINT) AS datetime_id,
    coalesce(vendor_id, -1) AS vendor_id, coalesce(payment_type, -1) AS payment_id,
    coalesce(pu_location_id, 264) AS pu_location_id, coalesce(do_location_id, 264) AS do_location_id,
    coalesce(passenger_count, 1) AS passenger_count, round(trip_distance, 2) AS trip_distance,
    round(trip_duration_min, 2) AS trip_duration_min, coalesce(round(tip_amount, 2), 0.0) AS tip_amount,
    round(total_amount, 2) AS total_amount, round(coalesce(congestion_surcharge, 0.0), 2) AS congestion_surcharge,
    CAST(year(pickup_datetime) AS INTEGER) AS year, pickup_datetime
  FROM silver
  WHERE pickup_datetime IS NOT NULL AND total_amount IS NOT NULL AND trip_distance IS NOT NULL
    AND trip_distance > 0 AND total_amount >= 0 AND trip_duration_min > 0
),
star AS (
  SELECT f.*, d.month, d.hour, d.day_of_week, d.is_weekend, d.is_rush_hour, d.time_of_day,
    d.date_only, v.vendor_name, p.payment_code, p.generates_tip,
    pu.zone_name AS pu_zone_name, pu.borough AS pu_borough, pu.region_group AS pu_region_group,
    dz.zone_name AS do_zone_name, dz.borough AS do_borough, dz.region_group AS do_region_group
  FROM fact f
  LEFT JOIN dim_datetime d USING (datetime_id)
  LEFT JOIN dim_vendor v ON f.vendor_id = v.vendor_id
  LEFT JOIN dim_payment p ON f.payment_id = p.payment_id
  LEFT JOIN loc1 pu ON f.pu_location_id = pu.location_id
  LEFT JOIN loc1 dz ON f.do_location_id = dz.location_id
)"""

_WITH = "WITH " + ",".join([_TYPED, _KEYED, _SILVER, _DIMS]) + "\n"

TYPED_ZONE_TRIPS = _WITH + "SELECT * EXCLUDE (line_hash) FROM typed"

_ZONE_RAW = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
             "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, "
             "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
             "congestion_surcharge")

TRIP_KEY_HASH = f"""
SELECT {_ZONE_RAW},
  md5(coalesce(VendorID, '') || coalesce({_ttext(_ts('tpep_pickup_datetime'))}, '')
      || coalesce({_ttext(_ts('tpep_dropoff_datetime'))}, '')
      || coalesce({_dtext(_dbl('trip_distance'))}, '')
      || coalesce(CAST({_int('payment_type')} AS VARCHAR), '')
      || coalesce(CAST({_int('PULocationID')} AS VARCHAR), '')
      || coalesce(CAST({_int('DOLocationID')} AS VARCHAR), '')
      || coalesce({_dtext(_dbl('total_amount'))}, '')) AS trip_id
FROM trips_zone"""

SILVER_TRIPS = _WITH + "SELECT * FROM silver"

DIM_DATETIME = _WITH + "SELECT * FROM dim_datetime"

DIM_LOCATION = _WITH + "SELECT * FROM dim_location"

FACT_TRIPS = _WITH + """
SELECT fact_id, datetime_id, vendor_id, payment_id, pu_location_id, do_location_id,
  passenger_count, trip_distance, trip_duration_min, tip_amount, total_amount,
  congestion_surcharge, year FROM fact"""

TRIPS_BY_YEAR_TIME_OF_DAY = _WITH + """
SELECT year, time_of_day, count(*) AS trips, sum(total_amount) AS revenue,
  avg(trip_distance) AS avg_trip_distance FROM star GROUP BY 1, 2"""

TIP_RATE_BY_MONTH = _WITH + """
SELECT year, month, count(*) AS tipped_trips, sum(tip_amount) AS tip_total,
  sum(total_amount) AS amount_total,
  CASE WHEN sum(total_amount) <> 0 THEN sum(tip_amount) / sum(total_amount) END AS tip_rate
FROM star WHERE generates_tip GROUP BY 1, 2"""

TIP_RATE_BY_PICKUP_BOROUGH = _WITH + """
SELECT pu_borough, count(*) AS tipped_trips, sum(tip_amount) AS tip_total,
  sum(total_amount) AS amount_total,
  CASE WHEN sum(total_amount) <> 0 THEN sum(tip_amount) / sum(total_amount) END AS tip_rate
FROM star WHERE generates_tip GROUP BY 1"""

BOROUGH_FLOW_MATRIX = _WITH + """
SELECT pu_borough, do_borough, count(*) AS trips, sum(total_amount) AS revenue,
  avg(trip_duration_min) AS avg_trip_duration_min FROM star GROUP BY 1, 2"""

HOURLY_DEMAND_PROFILE = _WITH + """
SELECT day_of_week, hour, count(*) AS trips, avg(trip_duration_min) AS avg_trip_duration_min,
  avg(trip_distance) AS avg_trip_distance FROM star GROUP BY 1, 2"""

RUSH_HOUR_SHARE_BY_MONTH = _WITH + """
SELECT year, month, count(*) AS trips, count(*) FILTER (WHERE is_rush_hour) AS rush_trips,
  count(*) FILTER (WHERE is_rush_hour) / count(*) AS rush_share FROM star GROUP BY 1, 2"""

TOP_PICKUP_ZONES_BY_MONTH = _WITH + """
SELECT year, month, pu_location_id, pu_zone_name, trips, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY trips DESC) AS INTEGER) AS rank
  FROM (SELECT year, month, pu_location_id, any_value(pu_zone_name) AS pu_zone_name,
               count(*) AS trips FROM star GROUP BY 1, 2, 3))
WHERE rank <= 10"""

VENDOR_SHARE_BY_MONTH = _WITH + """
SELECT year, month, vendor_id, vendor_name, trips,
  trips / sum(trips) OVER (PARTITION BY year, month) AS share
FROM (SELECT year, month, vendor_id, any_value(vendor_name) AS vendor_name, count(*) AS trips
      FROM star GROUP BY 1, 2, 3)"""

REVENUE_BY_PAYMENT_YEAR = _WITH + """
SELECT year, payment_id, any_value(payment_code) AS payment_code, count(*) AS trips,
  sum(total_amount) AS revenue, sum(tip_amount) AS tips, avg(total_amount) AS avg_total
FROM star GROUP BY 1, 2"""

AIRPORT_TRIPS_SUMMARY = _WITH + """
SELECT year, count(*) AS trips, count(*) FILTER (WHERE pu_region_group = 'Airports') AS from_airport,
  count(*) FILTER (WHERE do_region_group = 'Airports') AS to_airport,
  avg(total_amount) AS avg_total, avg(trip_distance) AS avg_trip_distance
FROM star WHERE pu_region_group = 'Airports' OR do_region_group = 'Airports' GROUP BY 1"""

CONGESTION_SURCHARGE_BY_MONTH = _WITH + """
SELECT year, month, count(*) AS trips, count(*) FILTER (WHERE congestion_surcharge > 0) AS charged_trips,
  sum(congestion_surcharge) AS surcharge_total FROM star GROUP BY 1, 2"""

SPEED_BY_HOUR = _WITH + """
SELECT hour, count(*) AS trips, sum(trip_distance) / (sum(trip_duration_min) / 60) AS avg_speed_mph
FROM star GROUP BY 1"""

WEEKEND_VS_WEEKDAY_KPIS = _WITH + """
SELECT is_weekend, count(*) AS trips, avg(trip_distance) AS avg_trip_distance,
  avg(trip_duration_min) AS avg_trip_duration_min, avg(total_amount) AS avg_total,
  CASE WHEN sum(total_amount) FILTER (WHERE generates_tip) <> 0
       THEN sum(tip_amount) FILTER (WHERE generates_tip) / sum(total_amount) FILTER (WHERE generates_tip)
  END AS card_tip_rate
FROM star GROUP BY 1"""

DAILY_KPIS = _WITH + """
SELECT date_only, CAST(year(date_only) AS INTEGER) AS year, count(*) AS trips,
  sum(passenger_count) AS passengers, sum(trip_distance) AS distance,
  sum(total_amount) AS revenue, sum(tip_amount) AS tips FROM star GROUP BY 1"""

ZONE_DAILY_ROLLING_7D = _WITH.rstrip() + """,
daily AS (SELECT pu_location_id, date_only, count(*) AS trips FROM star GROUP BY 1, 2)
SELECT d.pu_location_id, d.date_only, d.trips, sum(e.trips) AS trips_7d
FROM daily d JOIN daily e ON e.pu_location_id = d.pu_location_id
  AND e.date_only BETWEEN d.date_only - INTERVAL 6 DAY AND d.date_only
GROUP BY 1, 2, 3"""

BOROUGH_MONTH_OVER_MONTH = _WITH.rstrip() + """,
m AS (SELECT pu_borough, year, month, count(*) AS trips, year * 12 + month - 1 AS idx
      FROM star GROUP BY 1, 2, 3)
SELECT a.pu_borough, a.year, a.month, a.trips, b.trips AS prev_trips,
  (a.trips - b.trips) / b.trips AS pct_change
FROM m a LEFT JOIN m b ON a.pu_borough IS NOT DISTINCT FROM b.pu_borough AND b.idx = a.idx - 1"""

ZONE_YEAR_OVER_YEAR = _WITH.rstrip() + """,
y AS (SELECT pu_location_id, year, count(*) AS trips FROM fact GROUP BY 1, 2)
SELECT a.pu_location_id, a.year, a.trips, b.trips AS prev_year_trips,
  a.trips / b.trips - 1 AS growth
FROM y a LEFT JOIN y b ON a.pu_location_id = b.pu_location_id AND b.year = a.year - 1"""

BUSIEST_MINUTES = _WITH + """
SELECT datetime_id, trips, rank FROM (
  SELECT datetime_id, trips, CAST(rank() OVER (ORDER BY trips DESC) AS INTEGER) AS rank
  FROM (SELECT datetime_id, count(*) AS trips FROM fact GROUP BY 1)) WHERE rank <= 100"""

TOP_ROUTES = _WITH + """
SELECT pu_location_id, do_location_id, trips, avg_total, rank FROM (
  SELECT *, CAST(rank() OVER (ORDER BY trips DESC) AS INTEGER) AS rank
  FROM (SELECT pu_location_id, do_location_id, count(*) AS trips, avg(total_amount) AS avg_total
        FROM fact GROUP BY 1, 2)) WHERE rank <= 20"""

LONG_TRIP_OUTLIERS = _WITH + """
SELECT fact_id, datetime_id, pu_location_id, trip_distance, trip_duration_min,
  trip_distance / (trip_duration_min / 60) AS speed_mph, total_amount
FROM fact WHERE trip_duration_min > 240 OR trip_distance / (trip_duration_min / 60) > 80"""

REVENUE_BY_REGION_GROUP_YEAR = _WITH + """
SELECT pu_region_group, year, trips, revenue, tips, trips / sum(trips) OVER (PARTITION BY year) AS share
FROM (SELECT pu_region_group, year, count(*) AS trips, sum(total_amount) AS revenue,
             sum(tip_amount) AS tips FROM star GROUP BY 1, 2)"""

PASSENGER_MIX_BY_YEAR = _WITH + """
SELECT year, passenger_count, trips, trips / sum(trips) OVER (PARTITION BY year) AS share, avg_total
FROM (SELECT year, passenger_count, count(*) AS trips, avg(total_amount) AS avg_total
      FROM fact GROUP BY 1, 2)"""

SILVER_QUALITY_REPORT = _WITH + """
SELECT 'silver_trips' AS table_name, column_name, check_name, severity, failures,
  CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status
FROM (
  SELECT 'trip_id' AS column_name, 'not_null' AS check_name, 'error' AS severity,
    (SELECT count(*) FROM silver WHERE trip_id IS NULL) AS failures
  UNION ALL SELECT 'pickup_datetime', 'not_null', 'error',
    (SELECT count(*) FROM silver WHERE pickup_datetime IS NULL)
  UNION ALL SELECT 'dropoff_datetime', 'not_null', 'error',
    (SELECT count(*) FROM silver WHERE dropoff_datetime IS NULL)
  UNION ALL SELECT 'pu_location_id', 'not_null', 'error',
    (SELECT count(*) FROM silver WHERE pu_location_id IS NULL)
  UNION ALL SELECT 'do_location_id', 'not_null', 'error',
    (SELECT count(*) FROM silver WHERE do_location_id IS NULL)
  UNION ALL SELECT 'trip_id', 'unique', 'warn',
    (SELECT count(*) FROM (SELECT trip_id FROM silver WHERE trip_id IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'vendor_id', 'accepted_values', 'error',
    (SELECT count(DISTINCT vendor_id) FROM silver WHERE vendor_id NOT IN (-1, 1, 2, 3, 4))
  UNION ALL SELECT 'passenger_count', 'accepted_values', 'error',
    (SELECT count(DISTINCT passenger_count) FROM silver WHERE passenger_count NOT IN (1, 2, 3, 4, 5, 6))
  UNION ALL SELECT 'payment_type', 'accepted_values', 'error',
    (SELECT count(DISTINCT payment_type) FROM silver WHERE payment_type NOT IN (-1, 1, 2, 3, 4, 5))
)"""

MEASURE_RANGE_CHECK = _WITH + """
SELECT 'trip_distance' AS measure,
  count(*) FILTER (WHERE trip_distance IS NULL OR isnan(trip_distance) OR NOT (trip_distance > 0 AND trip_distance <= 200)) AS out_of_range,
  max(trip_distance) FILTER (WHERE NOT isnan(trip_distance)) AS max_value FROM fact
UNION ALL SELECT 'trip_duration_min',
  count(*) FILTER (WHERE trip_duration_min IS NULL OR isnan(trip_duration_min) OR NOT (trip_duration_min > 0)),
  max(trip_duration_min) FILTER (WHERE NOT isnan(trip_duration_min)) FROM fact
UNION ALL SELECT 'tip_amount',
  count(*) FILTER (WHERE tip_amount IS NULL OR isnan(tip_amount) OR NOT (tip_amount >= 0)),
  max(tip_amount) FILTER (WHERE NOT isnan(tip_amount)) FROM fact
UNION ALL SELECT 'total_amount',
  count(*) FILTER (WHERE total_amount IS NULL OR isnan(total_amount) OR NOT (total_amount >= 0 AND total_amount <= 1000)),
  max(total_amount) FILTER (WHERE NOT isnan(total_amount)) FROM fact"""

TRIP_FUNNEL_BY_YEAR = _WITH + """
SELECT b.year, b.bronze_rows, coalesce(s.silver_rows, 0) AS silver_rows,
  coalesce(f.fact_rows, 0) AS fact_rows
FROM (SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, count(*) AS bronze_rows FROM typed GROUP BY 1) b
LEFT JOIN (SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, count(*) AS silver_rows FROM silver GROUP BY 1) s
  ON b.year IS NOT DISTINCT FROM s.year
LEFT JOIN (SELECT year, count(*) AS fact_rows FROM fact GROUP BY 1) f
  ON b.year IS NOT DISTINCT FROM f.year"""

DELIVERY_HEADER_CHECK = """
SELECT source_file, folder, CAST(len(string_split(header, ',')) AS INTEGER) AS field_count,
  coalesce(CASE folder
    WHEN 'zone' THEN list_transform(string_split(header, ','), lambda x: lower(trim(x, ' '))) =
      ['vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
       'ratecodeid', 'store_and_fwd_flag', 'pulocationid', 'dolocationid', 'payment_type', 'fare_amount',
       'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount',
       'congestion_surcharge']
    WHEN 'gps' THEN list_transform(string_split(header, ','), lambda x: lower(trim(x, ' '))) =
      ['vendor_id', 'pickup_datetime', 'dropoff_datetime', 'passenger_count', 'trip_distance',
       'pickup_longitude', 'pickup_latitude', 'rate_code', 'store_and_fwd_flag', 'dropoff_longitude',
       'dropoff_latitude', 'payment_type', 'fare_amount', 'surcharge', 'mta_tax', 'tip_amount',
       'tolls_amount', 'total_amount']
    ELSE false END, false) AS header_ok
FROM deliveries"""

GPS_PAYMENT_CODE_AUDIT = """
SELECT upper(trim(payment_type, ' ')) AS payment_text,
  CASE upper(trim(payment_type, ' ')) WHEN 'CREDIT' THEN 1 WHEN 'CREDIT CARD' THEN 1 WHEN 'CASH' THEN 2
    WHEN 'NO CHARGE' THEN 3 WHEN 'DISPUTE' THEN 4 ELSE 5 END AS payment_code,
  count(*) AS row_count
FROM trips_gps GROUP BY 1"""

ZONE_LOOKUP_CONFLICTS = """
SELECT location_id, count(*) AS row_count, count(DISTINCT zone) AS distinct_zone_names FROM (
  SELECT CASE WHEN regexp_full_match(trim(LocationID, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(LocationID, ' ') AS INTEGER) END AS location_id,
         trim(Zone, ' ') AS zone
  FROM zone_lookup WHERE LocationID IS NOT NULL)
GROUP BY 1 HAVING count(*) > 1"""

VENDOR_CODE_AUDIT = f"""
SELECT 'trips_gps' AS table_name, vendor_id AS vendor_raw, count(*) AS row_count FROM trips_gps
WHERE vendor_id IS NOT NULL AND ({_int('vendor_id')}) IS NULL GROUP BY 2
UNION ALL
SELECT 'trips_zone', VendorID, count(*) FROM trips_zone
WHERE VendorID IS NOT NULL AND ({_int('VendorID')}) IS NULL GROUP BY 2"""

BRONZE_LAYER_SUMMARY = """
SELECT 'bronze_v1' AS table_name, (SELECT count(*) FROM trips_gps) AS row_count, 22 AS column_count
UNION ALL SELECT 'bronze_v2', (SELECT count(*) FROM trips_zone), 22
UNION ALL SELECT 'total', (SELECT count(*) FROM trips_gps) + (SELECT count(*) FROM trips_zone), NULL"""


_GPS_TYPED = f"""
gps_typed AS (
  SELECT
    md5(coalesce(vendor_id, '') || coalesce({_ttext(_ts('pickup_datetime'))}, '')
        || coalesce({_ttext(_ts('dropoff_datetime'))}, '') || coalesce({_dtext(_dbl('trip_distance'))}, ''))
      AS trip_id,
    {_int('vendor_id')} AS vendor_id, 'v1_gps' AS schema_version,
    {_ts('pickup_datetime')} AS pickup_datetime, {_ts('dropoff_datetime')} AS dropoff_datetime,
    {_int('passenger_count')} AS passenger_count, {_dbl('trip_distance')} AS trip_distance,
    {_int('rate_code')} AS ratecode_id, store_and_fwd_flag,
    CASE upper(trim(payment_type, ' ')) WHEN 'CREDIT' THEN 1 WHEN 'CREDIT CARD' THEN 1
      WHEN 'CASH' THEN 2 WHEN 'NO CHARGE' THEN 3 WHEN 'DISPUTE' THEN 4 ELSE 5 END AS payment_type,
    CAST(NULL AS INTEGER) AS pu_location_id, CAST(NULL AS INTEGER) AS do_location_id,
    {_dbl('pickup_longitude')} AS pickup_longitude, {_dbl('pickup_latitude')} AS pickup_latitude,
    {_dbl('dropoff_longitude')} AS dropoff_longitude, {_dbl('dropoff_latitude')} AS dropoff_latitude,
    {_dbl('fare_amount')} AS fare_amount, {_dbl('surcharge')} AS extra, {_dbl('mta_tax')} AS mta_tax,
    {_dbl('tip_amount')} AS tip_amount, {_dbl('tolls_amount')} AS tolls_amount,
    CAST(NULL AS DOUBLE) AS improvement_surcharge, CAST(NULL AS DOUBLE) AS congestion_surcharge,
    {_dbl('total_amount')} AS total_amount
  FROM trips_gps
),
zone_conformed AS (
  SELECT
    md5(coalesce(vendor_raw, '') || coalesce({_ttext('pickup_datetime')}, '')
        || coalesce({_ttext('dropoff_datetime')}, '') || coalesce({_dtext('trip_distance')}, ''))
      AS trip_id,
    vendor_id, 'v2_locationid' AS schema_version, pickup_datetime, dropoff_datetime,
    passenger_count, trip_distance, ratecode_id, store_and_fwd_flag, payment_type,
    pu_location_id, do_location_id, CAST(NULL AS DOUBLE) AS pickup_longitude,
    CAST(NULL AS DOUBLE) AS pickup_latitude, CAST(NULL AS DOUBLE) AS dropoff_longitude,
    CAST(NULL AS DOUBLE) AS dropoff_latitude, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, congestion_surcharge, total_amount
  FROM typed
),
unified AS (
  SELECT trip_id, vendor_id, schema_version, pickup_datetime, dropoff_datetime,
    round((epoch(dropoff_datetime) - epoch(pickup_datetime)) / 60.0, 2) AS trip_duration_min,
    CASE WHEN passenger_count IS NULL THEN 1 WHEN passenger_count BETWEEN 1 AND 6
         THEN passenger_count END AS passenger_count,
    CASE WHEN trip_distance > 0 THEN trip_distance END AS trip_distance,
    ratecode_id, store_and_fwd_flag, payment_type, pu_location_id, do_location_id,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    CASE WHEN fare_amount >= 0 THEN fare_amount END AS fare_amount,
    CASE WHEN extra >= 0 THEN extra END AS extra,
    CASE WHEN mta_tax >= 0 THEN mta_tax END AS mta_tax,
    CASE WHEN tip_amount >= 0 THEN tip_amount END AS tip_amount,
    CASE WHEN tolls_amount >= 0 THEN tolls_amount END AS tolls_amount,
    improvement_surcharge, congestion_surcharge,
    CASE WHEN total_amount >= 0 THEN total_amount END AS total_amount
  FROM (SELECT * FROM gps_typed UNION ALL SELECT * FROM zone_conformed)
  WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND dropoff_datetime > pickup_datetime AND year(pickup_datetime) BETWEEN 2009 AND 2019
)"""

_WITH_ALL = _WITH.rstrip() + "," + _GPS_TYPED + "\n"

SILVER_TRIPS_UNIFIED = _WITH_ALL + "SELECT * FROM unified"

UNIFIED_TRIPS_BY_YEAR = _WITH_ALL + """
SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, schema_version, count(*) AS trips,
  avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_total
FROM unified GROUP BY 1, 2"""

UNIFIED_PAYMENT_MIX_BY_YEAR = _WITH_ALL + """
SELECT year, payment_type, trips, trips / sum(trips) OVER (PARTITION BY year) AS share
FROM (SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, payment_type, count(*) AS trips
      FROM unified GROUP BY 1, 2)"""

UNIFIED_SILVER_QUALITY_REPORT = _WITH_ALL + """
SELECT 'silver_trips_unified' AS table_name, column_name, check_name, 'error' AS severity, failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
  SELECT 'trip_id' AS column_name, 'not_null' AS check_name,
    (SELECT count(*) FROM unified WHERE trip_id IS NULL) AS failures
  UNION ALL SELECT 'vendor_id', 'not_null', (SELECT count(*) FROM unified WHERE vendor_id IS NULL)
  UNION ALL SELECT 'pickup_datetime', 'not_null', (SELECT count(*) FROM unified WHERE pickup_datetime IS NULL)
  UNION ALL SELECT 'dropoff_datetime', 'not_null', (SELECT count(*) FROM unified WHERE dropoff_datetime IS NULL)
  UNION ALL SELECT 'pu_location_id', 'not_null', (SELECT count(*) FROM unified WHERE pu_location_id IS NULL)
  UNION ALL SELECT 'do_location_id', 'not_null', (SELECT count(*) FROM unified WHERE do_location_id IS NULL)
  UNION ALL SELECT 'trip_id', 'unique',
    (SELECT count(*) FROM (SELECT trip_id FROM unified WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'vendor_id', 'accepted_values',
    (SELECT count(DISTINCT vendor_id) FROM unified WHERE vendor_id NOT IN (1, 2))
  UNION ALL SELECT 'passenger_count', 'accepted_values',
    (SELECT count(DISTINCT passenger_count) FROM unified WHERE passenger_count NOT IN (1, 2, 3, 4, 5, 6))
  UNION ALL SELECT 'payment_type', 'accepted_values',
    (SELECT count(DISTINCT payment_type) FROM unified WHERE payment_type NOT IN (1, 2, 3, 4, 5))
)"""

GPS_PICKUP_GRID_DENSITY = f"""
SELECT CAST(year(p) AS INTEGER) AS year,
  CAST(floor(TRY_CAST(trim(pickup_longitude, ' ') AS DECIMAL(38, 12)) * 100) AS INTEGER) AS lon_cell,
  CAST(floor(TRY_CAST(trim(pickup_latitude, ' ') AS DECIMAL(38, 12)) * 100) AS INTEGER) AS lat_cell,
  count(*) AS trips
FROM (SELECT {_ts('pickup_datetime')} AS p, {_ts('dropoff_datetime')} AS d,
        {_dbl('pickup_longitude')} AS lon, {_dbl('pickup_latitude')} AS lat,
        pickup_longitude, pickup_latitude FROM trips_gps)
WHERE p IS NOT NULL AND d IS NOT NULL AND d > p AND year(p) BETWEEN 2009 AND 2019
  AND lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
  AND NOT (lon = 0 AND lat = 0)
GROUP BY 1, 2, 3"""

SILVER_REJECTS = _WITH + """
SELECT r.reason, coalesce(c.n, 0) AS row_count FROM (VALUES
  (0, 'missing_time'), (1, 'dropoff_not_after_pickup'), (2, 'year_out_of_range'),
  (3, 'distance_out_of_range'), (4, 'total_out_of_range'), (5, 'duplicate')) r(ord, reason)
LEFT JOIN (
  SELECT reason, count(*) AS n FROM (
    SELECT CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
      WHEN NOT (dropoff_datetime > pickup_datetime) THEN 'dropoff_not_after_pickup'
      WHEN NOT (year(pickup_datetime) BETWEEN 2016 AND 2019) THEN 'year_out_of_range'
      WHEN CASE WHEN trip_distance > 0 THEN trip_distance END IS NULL
        OR NOT (CASE WHEN trip_distance > 0 THEN trip_distance END <= 200) THEN 'distance_out_of_range'
      WHEN CASE WHEN total_amount >= 0 THEN total_amount END IS NULL
        OR NOT (CASE WHEN total_amount >= 0 THEN total_amount END BETWEEN 0 AND 1000) THEN 'total_out_of_range'
    END AS reason FROM typed) WHERE reason IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT 'duplicate', (SELECT count(*) FROM candidates) - (SELECT count(DISTINCT trip_id) FROM candidates)
) c USING (reason)"""

DUPLICATE_TRIP_REPORT = _WITH + f"""
SELECT trip_id, sum(n) AS candidate_rows, count(*) AS distinct_rows FROM (
  SELECT trip_id, {_SILVER_COLS}, count(*) AS n FROM candidates GROUP BY ALL)
GROUP BY 1 HAVING sum(n) >= 2"""

TRIP_KEY_COLLISIONS = f"""
SELECT trip_id, count(*) AS variants, sum(n) AS row_count FROM (
  SELECT trip_id, parts, count(*) AS n FROM (
    SELECT md5(array_to_string(parts, '')) AS trip_id, parts FROM (
      SELECT [coalesce(VendorID, ''), coalesce({_ttext(_ts('tpep_pickup_datetime'))}, ''),
              coalesce({_ttext(_ts('tpep_dropoff_datetime'))}, ''),
              coalesce({_dtext(_dbl('trip_distance'))}, ''),
              coalesce(CAST({_int('payment_type')} AS VARCHAR), ''),
              coalesce(CAST({_int('PULocationID')} AS VARCHAR), ''),
              coalesce(CAST({_int('DOLocationID')} AS VARCHAR), ''),
              coalesce({_dtext(_dbl('total_amount'))}, '')] AS parts FROM trips_zone))
  GROUP BY 1, 2)
GROUP BY 1 HAVING count(*) >= 2"""

DELIVERY_LAG_REPORT = f"""
WITH per_file AS (
  SELECT source_file, 'zone' AS folder, count(*) AS row_count,
    min({_ts('tpep_pickup_datetime')}) AS min_pickup, max({_ts('tpep_pickup_datetime')}) AS max_pickup
  FROM trips_zone GROUP BY 1
  UNION ALL
  SELECT source_file, 'gps', count(*), min({_ts('pickup_datetime')}), max({_ts('pickup_datetime')})
  FROM trips_gps GROUP BY 1
)
SELECT d.source_file, d.folder, CAST(d.landed_at AS TIMESTAMP) AS landed_at,
  coalesce(f.row_count, 0) AS row_count, f.min_pickup, f.max_pickup,
  CAST(floor((epoch(CAST(d.landed_at AS TIMESTAMP)) - epoch(f.max_pickup)) / 86400) AS INTEGER) AS lag_days
FROM deliveries d LEFT JOIN per_file f ON d.source_file = f.source_file AND d.folder = f.folder"""

STAR_TRIPS = _WITH + """
SELECT fact_id, datetime_id, year, month, hour, day_of_week, is_weekend, is_rush_hour, time_of_day,
  vendor_id, vendor_name, payment_id, payment_code, generates_tip, pu_location_id, pu_zone_name,
  pu_borough, pu_region_group, do_location_id, do_zone_name, do_borough, do_region_group,
  passenger_count, trip_distance, trip_duration_min, tip_amount, total_amount, congestion_surcharge
FROM star"""

UNKNOWN_MEMBER_USAGE = _WITH + """
SELECT 'datetime' AS role, 0 AS unknown_rows,
  (SELECT count(*) FROM fact WHERE datetime_id NOT IN (SELECT datetime_id FROM dim_datetime)) AS orphan_rows,
  (SELECT count(*) FROM fact) AS total_rows
UNION ALL SELECT 'vendor', (SELECT count(*) FROM fact WHERE vendor_id = -1),
  (SELECT count(*) FROM fact WHERE vendor_id NOT IN (SELECT vendor_id FROM dim_vendor)), (SELECT count(*) FROM fact)
UNION ALL SELECT 'payment', (SELECT count(*) FROM fact WHERE payment_id = -1),
  (SELECT count(*) FROM fact WHERE payment_id NOT IN (SELECT payment_id FROM dim_payment)), (SELECT count(*) FROM fact)
UNION ALL SELECT 'pickup_zone', (SELECT count(*) FROM fact WHERE pu_location_id = 264),
  (SELECT count(*) FROM fact WHERE pu_location_id NOT IN (SELECT location_id FROM loc1)), (SELECT count(*) FROM fact)
UNION ALL SELECT 'dropoff_zone', (SELECT count(*) FROM fact WHERE do_location_id = 264),
  (SELECT count(*) FROM fact WHERE do_location_id NOT IN (SELECT location_id FROM loc1)), (SELECT count(*) FROM fact)"""

ORPHAN_KEY_REPORT = _WITH + """
SELECT 'datetime' AS role, datetime_id AS key_value, count(*) AS row_count FROM fact
  WHERE datetime_id NOT IN (SELECT datetime_id FROM dim_datetime) GROUP BY 2
UNION ALL SELECT 'vendor', vendor_id, count(*) FROM fact
  WHERE vendor_id NOT IN (SELECT vendor_id FROM dim_vendor) GROUP BY 2
UNION ALL SELECT 'payment', payment_id, count(*) FROM fact
  WHERE payment_id NOT IN (SELECT payment_id FROM dim_payment) GROUP BY 2
UNION ALL SELECT 'pickup_zone', pu_location_id, count(*) FROM fact
  WHERE pu_location_id NOT IN (SELECT location_id FROM loc1) GROUP BY 2
UNION ALL SELECT 'dropoff_zone', do_location_id, count(*) FROM fact
  WHERE do_location_id NOT IN (SELECT location_id FROM loc1) GROUP BY 2"""

GOLD_STAR_BUILD = _WITH + """
SELECT 'dim_datetime' AS table_name, (SELECT count(*) FROM dim_datetime) AS row_count
UNION ALL SELECT 'dim_vendor', (SELECT count(*) FROM dim_vendor)
UNION ALL SELECT 'dim_payment', (SELECT count(*) FROM dim_payment)
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM dim_location)
UNION ALL SELECT 'fact_trips', (SELECT count(*) FROM fact)"""


def _nn_sql(table: str, col: str, severity: str = "error", label: str | None = None) -> str:
    return (f"SELECT '{label or table}' AS table_name, '{col}' AS column_name, "
            f"'not_null' AS check_name, '{severity}' AS severity, "
            f"(SELECT count(*) FROM {table} WHERE {col} IS NULL) AS failures")


def _uniq_sql(table: str, col: str, severity: str = "error", label: str | None = None) -> str:
    return (f"SELECT '{label or table}', '{col}', 'unique', '{severity}', (SELECT count(*) FROM "
            f"(SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))")


def _acc_sql(table: str, col: str, values: str, label: str | None = None) -> str:
    return (f"SELECT '{label or table}', '{col}', 'accepted_values', 'error', "
            f"(SELECT count(DISTINCT {col}) FROM {table} WHERE {col} NOT IN ({values}))")


def _rel_sql(col: str, parent: str, key: str, severity: str) -> str:
    return (f"SELECT 'fact_trips', '{col}', 'relationships', '{severity}', (SELECT count(*) FROM fact "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL))")


def _report(parts: list[str]) -> str:
    body = "\n  UNION ALL ".join(parts)
    return (f"SELECT table_name, column_name, check_name, severity, failures, CASE WHEN failures = 0 "
            f"THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status FROM (\n  {body})")


FACT_QUALITY_REPORT = _WITH + _report(
    [_nn_sql("fact", c, label="fact_trips")
     for c in ("fact_id", "datetime_id", "vendor_id", "payment_id", "pu_location_id",
               "do_location_id", "passenger_count", "trip_distance", "trip_duration_min",
               "tip_amount", "total_amount", "year")]
    + [_uniq_sql("fact", "fact_id", label="fact_trips"),
       _acc_sql("fact", "passenger_count", "1, 2, 3, 4, 5, 6", label="fact_trips"),
       _acc_sql("fact", "year", "2016, 2017, 2018, 2019", label="fact_trips"),
       _rel_sql("datetime_id", "dim_datetime", "datetime_id", "warn"),
       _rel_sql("vendor_id", "dim_vendor", "vendor_id", "error"),
       _rel_sql("payment_id", "dim_payment", "payment_id", "error"),
       _rel_sql("pu_location_id", "dim_location", "location_id", "warn"),
       _rel_sql("do_location_id", "dim_location", "location_id", "warn")])

GOLD_DIMENSION_QUALITY_REPORT = _WITH + _report(
    [_nn_sql("dim_datetime", c) for c in ("datetime_id", "pickup_datetime", "year", "quarter",
                                          "hour", "is_weekend", "is_rush_hour")]
    + [_uniq_sql("dim_datetime", "datetime_id"),
       _acc_sql("dim_datetime", "year", "2016, 2017, 2018, 2019"),
       _acc_sql("dim_datetime", "quarter", "1, 2, 3, 4"),
       _acc_sql("dim_datetime", "hour", ", ".join(str(h) for h in range(24))),
       _nn_sql("dim_vendor", "vendor_id"), _nn_sql("dim_vendor", "vendor_name"),
       _uniq_sql("dim_vendor", "vendor_id"), _acc_sql("dim_vendor", "vendor_id", "-1, 1, 2, 3, 4"),
       _nn_sql("dim_payment", "payment_id"), _nn_sql("dim_payment", "generates_tip"),
       _uniq_sql("dim_payment", "payment_id"),
       _acc_sql("dim_payment", "payment_id", "-1, 1, 2, 3, 4, 5"),
       _acc_sql("dim_payment", "generates_tip", "true, false"),
       _nn_sql("dim_location", "location_id"), _nn_sql("dim_location", "zone_name"),
       _nn_sql("dim_location", "borough"), _nn_sql("dim_location", "region_group"),
       _uniq_sql("dim_location", "location_id"),
       _acc_sql("dim_location", "borough",
                "'Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR', 'Unknown'"),
       _acc_sql("dim_location", "region_group",
                "'Manhattan', 'Outer Boroughs', 'Airports', 'Desconocido'")])


def _fail_sql(table: str, col: str, parsed: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, count({col}) AS non_null_values, "
            f"count(*) FILTER (WHERE {col} IS NOT NULL AND ({parsed}) IS NULL) AS parse_failures "
            f"FROM {table}")


CAST_FAILURE_PROFILE = "\nUNION ALL\n".join(
    [_fail_sql("trips_gps", c, f(c)) for c, f in (
        ("vendor_id", _int), ("pickup_datetime", _ts), ("dropoff_datetime", _ts),
        ("passenger_count", _int), ("trip_distance", _dbl), ("pickup_longitude", _dbl),
        ("pickup_latitude", _dbl), ("rate_code", _int), ("dropoff_longitude", _dbl),
        ("dropoff_latitude", _dbl), ("fare_amount", _dbl), ("surcharge", _dbl), ("mta_tax", _dbl),
        ("tip_amount", _dbl), ("tolls_amount", _dbl), ("total_amount", _dbl))]
    + [_fail_sql("trips_zone", c, f(c)) for c, f in (
        ("VendorID", _int), ("tpep_pickup_datetime", _ts), ("tpep_dropoff_datetime", _ts),
        ("passenger_count", _int), ("trip_distance", _dbl), ("RatecodeID", _int),
        ("PULocationID", _int), ("DOLocationID", _int), ("payment_type", _int),
        ("fare_amount", _dbl), ("extra", _dbl), ("mta_tax", _dbl), ("tip_amount", _dbl),
        ("tolls_amount", _dbl), ("improvement_surcharge", _dbl), ("total_amount", _dbl),
        ("congestion_surcharge", _dbl))])

BRONZE_ZONE_QUARANTINE = f"""
SELECT source_file, {_ZONE_RAW} FROM trips_zone
WHERE source_file IN (SELECT source_file FROM ({DELIVERY_HEADER_CHECK}) WHERE NOT header_ok)"""

QUERIES = {
    "typed_zone_trips": TYPED_ZONE_TRIPS,
    "trip_key_hash": TRIP_KEY_HASH,
    "silver_trips": SILVER_TRIPS,
    "dim_datetime": DIM_DATETIME,
    "dim_location": DIM_LOCATION,
    "fact_trips": FACT_TRIPS,
    "trips_by_year_time_of_day": TRIPS_BY_YEAR_TIME_OF_DAY,
    "tip_rate_by_month": TIP_RATE_BY_MONTH,
    "tip_rate_by_pickup_borough": TIP_RATE_BY_PICKUP_BOROUGH,
    "borough_flow_matrix": BOROUGH_FLOW_MATRIX,
    "hourly_demand_profile": HOURLY_DEMAND_PROFILE,
    "rush_hour_share_by_month": RUSH_HOUR_SHARE_BY_MONTH,
    "top_pickup_zones_by_month": TOP_PICKUP_ZONES_BY_MONTH,
    "vendor_share_by_month": VENDOR_SHARE_BY_MONTH,
    "revenue_by_payment_year": REVENUE_BY_PAYMENT_YEAR,
    "airport_trips_summary": AIRPORT_TRIPS_SUMMARY,
    "congestion_surcharge_by_month": CONGESTION_SURCHARGE_BY_MONTH,
    "speed_by_hour": SPEED_BY_HOUR,
    "weekend_vs_weekday_kpis": WEEKEND_VS_WEEKDAY_KPIS,
    "daily_kpis": DAILY_KPIS,
    "zone_daily_rolling_7d": ZONE_DAILY_ROLLING_7D,
    "borough_month_over_month": BOROUGH_MONTH_OVER_MONTH,
    "zone_year_over_year": ZONE_YEAR_OVER_YEAR,
    "busiest_minutes": BUSIEST_MINUTES,
    "top_routes": TOP_ROUTES,
    "long_trip_outliers": LONG_TRIP_OUTLIERS,
    "revenue_by_region_group_year": REVENUE_BY_REGION_GROUP_YEAR,
    "passenger_mix_by_year": PASSENGER_MIX_BY_YEAR,
    "silver_quality_report": SILVER_QUALITY_REPORT,
    "measure_range_check": MEASURE_RANGE_CHECK,
    "trip_funnel_by_year": TRIP_FUNNEL_BY_YEAR,
    "delivery_header_check": DELIVERY_HEADER_CHECK,
    "gps_payment_code_audit": GPS_PAYMENT_CODE_AUDIT,
    "zone_lookup_conflicts": ZONE_LOOKUP_CONFLICTS,
    "vendor_code_audit": VENDOR_CODE_AUDIT,
    "bronze_layer_summary": BRONZE_LAYER_SUMMARY,
    "silver_trips_unified": SILVER_TRIPS_UNIFIED,
    "unified_trips_by_year": UNIFIED_TRIPS_BY_YEAR,
    "unified_payment_mix_by_year": UNIFIED_PAYMENT_MIX_BY_YEAR,
    "unified_silver_quality_report": UNIFIED_SILVER_QUALITY_REPORT,
    "gps_pickup_grid_density": GPS_PICKUP_GRID_DENSITY,
    "silver_rejects": SILVER_REJECTS,
    "duplicate_trip_report": DUPLICATE_TRIP_REPORT,
    "trip_key_collisions": TRIP_KEY_COLLISIONS,
    "delivery_lag_report": DELIVERY_LAG_REPORT,
    "star_trips": STAR_TRIPS,
    "unknown_member_usage": UNKNOWN_MEMBER_USAGE,
    "orphan_key_report": ORPHAN_KEY_REPORT,
    "gold_star_build": GOLD_STAR_BUILD,
    "fact_quality_report": FACT_QUALITY_REPORT,
    "gold_dimension_quality_report": GOLD_DIMENSION_QUALITY_REPORT,
    "cast_failure_profile": CAST_FAILURE_PROFILE,
    "bronze_zone_quarantine": BRONZE_ZONE_QUARANTINE,
}
