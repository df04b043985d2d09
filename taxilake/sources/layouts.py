"""The two raw trip layouts and the tags stamped on their bronze tables.

Both layouts have 18 fields, bound by position and kept as nullable text in
bronze. The GPS layout covers 2009-2015 deliveries; the zone layout, with
pickup and dropoff zone ids instead of coordinates, covers 2016-2019.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

# GPS-layout field names in file order.
GPS_FIELDS = (
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "pickup_longitude", "pickup_latitude", "rate_code",
    "store_and_fwd_flag", "dropoff_longitude", "dropoff_latitude", "payment_type",
    "fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount",
    "total_amount",
)

# Zone-layout field names in file order.
ZONE_FIELDS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID",
    "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge",
)

AUDIT_COLUMNS = ("ingestion_timestamp", "source", "layer", "schema_version")


@dataclass(frozen=True)
class Layout:
    """A raw layout: its fields and the lineage tags of its bronze table."""

    name: str
    folder: str
    fields: tuple[str, ...]
    source: str
    schema_version: str
    bronze_table: str

    @property
    def schema(self) -> StructType:
        """All-text positional schema; no inference."""
        return StructType([StructField(f, StringType(), True) for f in self.fields])


# Lineage tags written to the bronze tables.
GPS = Layout(
    name="gps", folder="gps", fields=GPS_FIELDS,
    source="nyctaxi_yellow_2009_2015", schema_version="v1_gps",
    bronze_table="bronze_v1",
)
ZONE = Layout(
    name="zone", folder="zone", fields=ZONE_FIELDS,
    source="nyctaxi_yellow_2016_2019", schema_version="v2_locationid",
    bronze_table="bronze_v2",
)
BRONZE_LAYER = "bronze"
LAYOUTS = {GPS.folder: GPS, ZONE.folder: ZONE}
