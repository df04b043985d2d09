"""The taxi pipeline over one source folder, built lazily.

``Sources`` names the landed tables of a folder; ``Pipeline`` composes the
bronze, silver and gold frames from them on first use, so a job touches only
what it needs and Catalyst sees each plan whole.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.plans import gold, silver
from taxilake.session import configure_session
from taxilake.sources.layouts import GPS, ZONE
from taxilake.sources.readers import read_landed, read_lookup, read_table


class Sources:
    """The landed tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = configure_session(spark)
        self.dir = source_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}.parquet"

    def spread(self, df: DataFrame) -> DataFrame:
        """Spread rows over the cluster's cores when the scan yields fewer splits.

        A landed file stored as a single row group is read by one task; the
        parsing that follows is CPU-heavy, so such input is redistributed
        round-robin. Large inputs already have more splits than cores and
        are left as read.
        """
        cores = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            return df.repartition(cores)
        return df

    def zone_lines(self) -> DataFrame:
        """Zone-folder lines bound to the zone layout, with ``source_file``."""
        return self.spread(read_landed(self.spark, self.path("trips_zone"), ZONE))

    def gps_lines(self) -> DataFrame:
        return self.spread(read_landed(self.spark, self.path("trips_gps"), GPS))

    def deliveries(self) -> DataFrame:
        d = read_table(self.spark, self.path("deliveries"))
        return d.withColumn("landed_at", F.col("landed_at").cast("timestamp"))

    def zone_lookup(self) -> DataFrame:
        return read_lookup(self.spark, self.path("zone_lookup"))


class Pipeline:
    """Lazily composed frames of the warehouse over ``Sources``."""

    def __init__(self, sources: Sources, num_partitions: int | None = None):
        self.src = sources
        self.spark = sources.spark
        self.num_partitions = num_partitions

    # bronze as landed
    @cached_property
    def bronze_v2(self) -> DataFrame:
        return self.src.zone_lines().drop("source_file")

    @cached_property
    def bronze_v1(self) -> DataFrame:
        return self.src.gps_lines().drop("source_file")

    # silver
    @cached_property
    def typed_zone(self) -> DataFrame:
        return silver.typed_zone_trips(self.bronze_v2)

    @cached_property
    def candidates(self) -> DataFrame:
        return silver.silver_candidates(self.bronze_v2)

    @cached_property
    def silver(self) -> DataFrame:
        return silver.silver_trips(self.bronze_v2)

    @cached_property
    def report_silver(self) -> DataFrame:
        """Silver's rows by a plan that shuffles only the columns read from it."""
        return silver.silver_for_reports(self.bronze_v2)

    @cached_property
    def unified(self) -> DataFrame:
        return silver.silver_trips_unified(self.bronze_v1, self.bronze_v2)

    # gold
    @cached_property
    def dim_datetime(self) -> DataFrame:
        return gold.dim_datetime(self.report_silver)

    @cached_property
    def dim_vendor(self) -> DataFrame:
        return gold.dim_vendor(self.spark)

    @cached_property
    def dim_payment(self) -> DataFrame:
        return gold.dim_payment(self.spark)

    @cached_property
    def dim_location(self) -> DataFrame:
        return gold.dim_location(self.src.zone_lookup())

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Fact rows without ``fact_id``, for reports that do not need it."""
        return gold.fact_rows(self.report_silver)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_trips(self.silver, self.num_partitions)

    def star_of(self, fact: DataFrame) -> DataFrame:
        return gold.star_trips(fact, self.dim_vendor, self.dim_payment, self.dim_location)

    @cached_property
    def star_rows(self) -> DataFrame:
        """Star attributes over fact rows without ``fact_id``."""
        return self.star_of(self.fact_rows)

    @cached_property
    def star(self) -> DataFrame:
        return self.star_of(self.fact).select(*gold.STAR_COLUMNS)

    def store_silver(self, lake, layer: str = "silver", table: str = "silver_trips") -> "Pipeline":
        """Write silver once and build everything after it from the stored table.

        Jobs that read silver more than once (a fact and a dimension, or a
        suite's several scans) then parse the raw lines a single time.
        """
        self.__dict__["silver"] = self.__dict__["report_silver"] = lake.write(self.silver, layer, table)
        for name in ("dim_datetime", "fact_rows", "fact", "star_rows", "star"):
            self.__dict__.pop(name, None)
        return self

    def dims(self) -> dict[str, DataFrame]:
        return {"dim_datetime": self.dim_datetime, "dim_vendor": self.dim_vendor,
                "dim_payment": self.dim_payment, "dim_location": self.dim_location}

    def fact_rows_with_dates(self) -> DataFrame:
        return self.fact_rows.withColumn("date_only", F.to_date("pickup_datetime"))


def pipeline(spark: SparkSession, source_dir: str) -> Pipeline:
    return Pipeline(Sources(spark, source_dir))
