"""Readers for raw deliveries, landed trip lines and the zone lookup.

Two forms of raw input are supported:

* gzip CSV files as delivered, read with a fixed all-text schema bound by
  position (no inference, which breaks on corrupt rows); and
* landed-line tables, where each CSV data line has already been split into
  its fields and stored with the file it came from (``source_file``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from taxilake.sources.layouts import Layout

CORRUPT_COLUMN = "_corrupt_record"
LOOKUP_COLUMNS = ("LocationID", "Borough", "Zone", "service_zone")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table by path."""
    return spark.read.parquet(path)


def bind_landed(df: DataFrame, layout: Layout, keep_source_file: bool = True) -> DataFrame:
    """Bind the fields of a landed-line table to ``layout`` by position.

    The columns after ``source_file`` are renamed, in order, to the layout's
    names and kept as text.
    """
    fields = [c for c in df.columns if c != "source_file"]
    if len(fields) != len(layout.fields):
        raise ValueError(
            f"{layout.name} layout has {len(layout.fields)} fields, table has {len(fields)}"
        )
    cols = [F.col(src).cast("string").alias(dst) for src, dst in zip(fields, layout.fields)]
    if keep_source_file and "source_file" in df.columns:
        cols = [F.col("source_file")] + cols
    return df.select(*cols)


def read_landed(spark: SparkSession, path: str, layout: Layout,
                keep_source_file: bool = True) -> DataFrame:
    """Read a landed-line Parquet table and bind it to ``layout``."""
    return bind_landed(spark.read.parquet(path), layout, keep_source_file)


def csv_scan_raw(spark: SparkSession, paths: str | Sequence[str], layout: Layout,
                 with_source_file: bool = False, corrupt_column: bool = False,
                 enforce_header: bool = False, quoted: bool = False) -> DataFrame:
    """Read delivered CSV files with a header, binding fields by position.

    Every field is nullable text. Without ``corrupt_column`` Spark pads short
    lines with NULLs and drops extra fields. With it, such lines also keep
    their whole raw text in ``_corrupt_record``. ``enforce_header`` makes
    Spark reject a file whose header names differ from the layout's. ``quoted``
    reads fields in double quotes whole, with the line breaks and doubled quotes in them.
    """
    schema = layout.schema
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE")
              .option("enforceSchema", not enforce_header))
    if quoted:
        reader = reader.option("multiLine", True).option("escape", '"')
    if corrupt_column:
        schema = StructType(schema.fields + [StructField(CORRUPT_COLUMN, StringType(), True)])
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    df = reader.schema(schema).csv(list(paths) if not isinstance(paths, str) else paths)
    if with_source_file:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with header names and inferred types, to explore a generation."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def lookup_scan(df: DataFrame, columns: Sequence[str] = LOOKUP_COLUMNS) -> DataFrame:
    """Select lookup columns by header name, as text."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def read_lookup(spark: SparkSession, path: str, columns: Sequence[str] = LOOKUP_COLUMNS) -> DataFrame:
    """Read the zone lookup (CSV with a header, or Parquet) by column name."""
    if path.endswith(".csv") or path.endswith(".csv.gz"):
        df = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    else:
        df = spark.read.parquet(path)
    return lookup_scan(df, columns)
