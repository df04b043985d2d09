"""Structured Streaming loads over a landing folder of delivered files.

Delivered files land in a folder as Parquet files of raw lines (``source_file``
plus the 18 zone-layout fields, all text). Each stream reads with a fixed
schema and takes new files in bounded micro-batches, in the order they land
(Spark orders new files by modification time), so a long backlog needs few of them.
Progress is kept in a checkpoint folder: a stopped stream restarted
on the same checkpoint resumes where it stopped, with file sinks committing
each batch exactly once.

* bronze: landing files to bronze v2, with the batch's processing time;
* silver: bronze stream through silver steps 1-4, keeping only the first row
  of every ``trip_id`` (the seen ids live in the stream's state store);
* 15-minute pickups: silver stream joined to the zones, windowed counts and
  revenue upserted into a serving table as windows change;
* late data: daily counts with a three-day event-time watermark that moves on
  with every file, writing the rows that arrive too late to a side table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from taxilake.functions.parsing import parse_time
from taxilake.operators.star import broadcast_if_small, one_row_per_key
from taxilake.plans import silver
from taxilake.plans.bronze import audit_stamp
from taxilake.sources.layouts import AUDIT_COLUMNS, ZONE

LANDED_SCHEMA = StructType([StructField("source_file", StringType(), True),
                            *ZONE.schema.fields])
# Files older than this relative to the newest are still picked up.
MAX_FILE_AGE = "36500d"
FILES_PER_BATCH = 1000
WATERMARK_DAYS = 3
WINDOW = "15 minutes"


def _read_files(spark: SparkSession, path: str, schema: StructType,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", MAX_FILE_AGE).parquet(path))


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()


def bronze_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Landing files to bronze v2 (``source_file``, 18 text fields, audit columns)."""
    lines = _read_files(spark, landing, LANDED_SCHEMA)
    rows = audit_stamp(lines.select("source_file", *ZONE.fields), ZONE)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _run(writer, available_now)


BRONZE_STREAM_SCHEMA = StructType([
    *LANDED_SCHEMA.fields,
    StructField("ingestion_timestamp", TimestampType(), True),
    *[StructField(c, StringType(), True) for c in AUDIT_COLUMNS[1:]],
])


def silver_stream(spark: SparkSession, bronze_table: str, table: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Bronze v2 stream to silver: steps 1-4, then first occurrence of each trip_id.

    ``dropDuplicates`` without a watermark keeps every seen trip id in the
    state store (on disk, see ``taxilake.session``), so a repeat is dropped however
    late it arrives.
    """
    bronze = _read_files(spark, bronze_table, BRONZE_STREAM_SCHEMA)
    rows = silver.silver_candidates(bronze.select(*ZONE.fields)).dropDuplicates(["trip_id"])
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _run(writer, available_now)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; storage errors are raised, not taken for absence."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found))


def _epoch_sink(serving: str):
    """foreachBatch sink: keep each batch's changed windows in the batch's own partition.

    Nothing written earlier is touched, and a batch replayed after a stop replaces
    its own partition, so no stop can lose or double a window.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(serving))
    return write


def pickups_per_15min(spark: SparkSession, serving: str) -> DataFrame:
    """The newest totals of every window and borough in the stream's serving table."""
    values = F.struct("trips", "revenue")
    return (spark.read.parquet(serving).groupBy("window_start", "pu_borough")
            .agg(F.max_by(values, "epoch").alias("v"))
            .select("window_start", "pu_borough", "v.trips", "v.revenue"))


def pickups_per_15min_stream(spark: SparkSession, silver_table: str,
                             locations: DataFrame, serving: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Trips and revenue per 15-minute pickup window and pickup borough.

    No watermark: every trip counts however late its file lands; the window
    state is bounded by the number of windows, not by trips.
    """
    trips = _read_files(spark, silver_table, silver.SILVER_SCHEMA)
    zones = broadcast_if_small(one_row_per_key(
        locations.select("location_id", F.col("borough").alias("pu_borough")), "location_id"))
    joined = trips.join(zones, trips["pu_location_id"] == zones["location_id"], "left")
    agg = (joined.groupBy(F.window("pickup_datetime", WINDOW).alias("w"), "pu_borough")
           .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
           .select(F.col("w.start").alias("window_start"), "pu_borough", "trips", "revenue"))
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_epoch_sink(serving)))
    return _run(writer, available_now)


def _late_rows_sink(state_root: str):
    """foreachBatch sink that classifies each file's rows against the file's watermark.

    The watermark of a file is the latest counted pickup of all earlier files, in this
    batch or before it, minus three days. Files follow each other by the time they landed,
    then by path. Per batch the sink writes (overwriting its own
    ``epoch`` partition, so a replay never doubles) the late rows, the daily
    counts and the running latest pickup.
    """
    state_path, late_path, counts_path = (f"{state_root}/{n}" for n in
                                          ("watermark", "late_rows", "daily_counts"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        prior = None
        if path_exists(spark, state_path):
            prior = (spark.read.parquet(state_path).where(F.col("epoch") < epoch_id)
                     .agg(F.max("max_pickup").alias("m")).first()["m"])
        pickup = parse_time("tpep_pickup_datetime")
        counted = batch.select("source_file", "tpep_pickup_datetime", "file", "landed", pickup.alias("pickup")) \
            .where(F.col("pickup").isNotNull() & F.year("pickup").between(*silver.SILVER_YEARS)) \
            .checkpoint(eager=True)
        earlier = Window.orderBy("landed", "file").rowsBetween(Window.unboundedPreceding, -1)
        latest_before = F.greatest(F.max("latest").over(earlier), F.lit(prior).cast("timestamp"))
        marks = (counted.groupBy("landed", "file").agg(F.max("pickup").alias("latest"))
                 .select("file", "latest", (latest_before - F.expr(f"INTERVAL {WATERMARK_DAYS} DAYS")).alias("watermark"))
                 .checkpoint(eager=True))
        late = F.coalesce(F.col("pickup") < F.col("watermark"), F.lit(False))
        flagged = (counted.join(F.broadcast(marks), "file")  # a row per file of the batch
                   .select("source_file", "tpep_pickup_datetime", "pickup", late.alias("is_late"),
                           F.lit(epoch_id).alias("epoch")))

        def w(df: DataFrame, path: str) -> None:
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("epoch").parquet(path))
        w(flagged.where("is_late").drop("is_late"), late_path)
        w(flagged.groupBy("epoch", F.to_date("pickup").alias("pickup_date"))
          .agg(F.count_if(~F.col("is_late")).alias("on_time_rows"),
               F.count_if(F.col("is_late")).alias("late_rows")), counts_path)
        latest = marks.agg(F.max("latest").alias("m")).first()["m"]
        running = max([x for x in (prior, latest) if x is not None], default=None)
        state = spark.createDataFrame([(epoch_id, running)], "epoch long, max_pickup timestamp")
        w(state, state_path)
    return write


def late_data_stream(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                     available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    # only what the sink uses: it gets a batch as rows already read, so columns are not pruned there
    lines = _read_files(spark, landing, LANDED_SCHEMA, files_per_batch).select(
        "source_file", "tpep_pickup_datetime", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("landed"))
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_late_rows_sink(state_root)))
    return _run(writer, available_now)


def late_data_daily_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Final daily on-time and late row counts from the late-data stream's output."""
    counts = spark.read.parquet(f"{state_root}/daily_counts")
    return (counts.groupBy("pickup_date")
            .agg(F.sum("on_time_rows").cast("long").alias("on_time_rows"),
                 F.sum("late_rows").cast("long").alias("late_rows")))
