"""Raw deliveries to bronze: audit stamping, header checks, quarantine and loads.

Bronze keeps every raw line as text under its layout's names, with four
audit columns. Loads overwrite (full) or append (incremental); the stored
row count is checked against the rows the write consumed, observed during
the write itself rather than by a second scan of the input.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from taxilake.operators.conform import union_batches
from taxilake.operators.star import broadcast_if_small
from taxilake.operators.summary import preview
from taxilake.sources.lakehouse import Lakehouse
from taxilake.sources.layouts import AUDIT_COLUMNS, BRONZE_LAYER, GPS, LAYOUTS, ZONE, Layout

log = logging.getLogger(__name__)

LEDGER_TABLE = "load_ledger"
QUARANTINE_TABLE = "bronze_v2_quarantine"


def audit_stamp(df: DataFrame, layout: Layout, at: datetime | None = None) -> DataFrame:
    """Append ``ingestion_timestamp`` (one value per write) and lineage tags."""
    ts = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumns({
        "ingestion_timestamp": ts,
        "source": F.lit(layout.source),
        "layer": F.lit(BRONZE_LAYER),
        "schema_version": F.lit(layout.schema_version),
    })


def bronze_rows(lines: DataFrame, layout: Layout, at: datetime | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Layout fields as raw text plus audit columns; of other columns only those in ``keep``."""
    return audit_stamp(lines.select(*layout.fields, *keep), layout, at)


@dataclass
class LoadResult:
    table: DataFrame
    rows_read: int
    rows_stored: int
    columns: int
    preview: DataFrame


def load_bronze(lake: Lakehouse, lines: DataFrame, layout: Layout,
                at: datetime | None = None) -> LoadResult:
    """Overwrite the layout's bronze table and verify it.

    Creates the bronze namespace if missing, writes, re-reads the stored
    table and checks that its row count equals the rows the write read.
    """
    obs = Observation(f"{layout.bronze_table}_rows")
    rows = bronze_rows(lines, layout, at).observe(obs, F.count(F.lit(1)).alias("rows"))
    stored = lake.write(rows, BRONZE_LAYER, layout.bronze_table)
    rows_read = int(obs.get["rows"])
    rows_stored = stored.count()
    if rows_read != rows_stored:
        raise RuntimeError(f"{layout.bronze_table}: read {rows_read} rows, stored {rows_stored}")
    log.info("%s: %d rows, %d columns", layout.bronze_table, rows_stored, len(stored.columns))
    return LoadResult(stored, rows_read, rows_stored, len(stored.columns), preview(stored, 5))


def bronze_gps(lake: Lakehouse, batches: Sequence[DataFrame], at: datetime | None = None) -> LoadResult:
    """GPS layout: batches of one layout (2009, then 2010-2015) as a bag union."""
    return load_bronze(lake, union_batches(*[b.select(*GPS.fields) for b in batches]), GPS, at)


def bronze_zones(lake: Lakehouse, lines: DataFrame, at: datetime | None = None) -> LoadResult:
    return load_bronze(lake, lines, ZONE, at)


# header checks ------------------------------------------------------------------

def delivery_header_check(deliveries: DataFrame) -> DataFrame:
    """Per delivered file: header field count and whether it matches its folder's layout.

    Names are trimmed of spaces and compared without regard to case, in order.
    """
    names = F.transform(F.split("header", ","), lambda x: F.lower(F.trim(x)))
    ok = F.lit(False)
    for folder, layout in LAYOUTS.items():
        expected = F.array(*[F.lit(n.lower()) for n in layout.fields])
        ok = F.when(F.col("folder") == folder, F.coalesce(names == expected, F.lit(False))) \
            .otherwise(ok)
    return deliveries.select("source_file", "folder",
                             F.size(F.split("header", ",")).cast("int").alias("field_count"),
                             ok.alias("header_ok"))


def quarantine_zone_lines(lake: Lakehouse, lines: DataFrame, deliveries: DataFrame,
                          at: datetime | None = None) -> tuple[DataFrame, LoadResult]:
    """Divert lines of zone-folder files whose header is not the zone layout.

    Writes the quarantine table (with the file name) and bronze v2 without
    those lines. Lines of files missing from the deliveries are kept.
    """
    bad = delivery_header_check(deliveries).where(~F.col("header_ok")).select("source_file")
    bad = broadcast_if_small(bad)
    held = lines.join(bad, "source_file", "left_semi").select("source_file", *ZONE.fields)
    kept = lines.join(bad, "source_file", "left_anti")
    quarantined = lake.write(held, BRONZE_LAYER, QUARANTINE_TABLE)
    counts = quarantined.agg(F.count_distinct("source_file").alias("files"),
                             F.count(F.lit(1)).alias("rows")).first()
    log.info("quarantined %d files, %d rows", counts["files"], counts["rows"])
    return quarantined, bronze_zones(lake, kept, at)


# incremental loads -----------------------------------------------------------------

def _committed(lake: Lakehouse) -> DataFrame | None:
    if not lake.exists(BRONZE_LAYER, LEDGER_TABLE):
        return None
    return lake.read(BRONZE_LAYER, LEDGER_TABLE)


def _committed_rows(lake: Lakehouse, layout: Layout) -> DataFrame:
    rows = lake.read(BRONZE_LAYER, f"{layout.bronze_table}_incremental")
    runs = _committed(lake).select("run_id", "source_file").distinct()
    return rows.join(broadcast_if_small(runs), ["run_id", "source_file"], "left_semi")


def committed_bronze(lake: Lakehouse, layout: Layout) -> DataFrame:
    """Incrementally loaded bronze rows of committed runs only, in bronze shape.

    Rows written by a run that stopped before its ledger commit are never
    visible; the rerun loads those files again under its own run id.
    """
    return _committed_rows(lake, layout).select(*layout.fields, *AUDIT_COLUMNS)


def incremental_load(lake: Lakehouse, deliveries: DataFrame, lines: dict[str, DataFrame],
                     cutoff: datetime,
                     at: datetime | None = None) -> int:
    """Append the files landed up to ``cutoff`` that no earlier run committed.

    ``lines`` maps a folder to its landed-line table. The
    rows go to ``<bronze table>_incremental`` under an id of this run's own; the
    ledger row of each file is appended afterwards, which commits the run. So
    rows of a run that stopped in between stay invisible. Returns
    the number of files committed.
    """
    run_id = uuid.uuid4().hex
    ledger = _committed(lake)
    pending = deliveries.where(F.col("landed_at") <= F.lit(cutoff))
    if ledger is not None:
        pending = pending.join(broadcast_if_small(ledger.select("source_file")),
                               "source_file", "left_anti")
    pending = pending.select("source_file", "folder", "landed_at")
    pending = pending.checkpoint(eager=True)
    if pending.isEmpty():
        return 0
    files = broadcast_if_small(pending.select("source_file", "folder"))
    folders = {r["folder"] for r in pending.select("folder").distinct().collect()}
    for folder, layout in LAYOUTS.items():
        if folder not in lines or folder not in folders:
            continue
        picked = lines[folder].join(files.where(F.col("folder") == folder).select("source_file"),
                                    "source_file", "left_semi")
        rows = audit_stamp(picked.select("source_file", *layout.fields), layout, at) \
            .withColumn("run_id", F.lit(run_id))
        lake.write(rows, BRONZE_LAYER, f"{layout.bronze_table}_incremental", mode="append",
                   partition_by=["run_id"])
    entries = pending.withColumn("run_id", F.lit(run_id)) \
        .withColumn("committed_at", F.current_timestamp())
    lake.write(entries, BRONZE_LAYER, LEDGER_TABLE, mode="append")
    return pending.count()


def loaded_file_counts(lake: Lakehouse, deliveries: DataFrame) -> DataFrame:
    """Per delivered file: rows loaded by committed runs (0 for an empty file)."""
    counts = None
    for layout in LAYOUTS.values():
        t = f"{layout.bronze_table}_incremental"
        if not lake.exists(BRONZE_LAYER, t):
            continue
        part = (_committed_rows(lake, layout).groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("rows_loaded")))
        counts = part if counts is None else counts.unionByName(part)
    out = deliveries.select("source_file", "folder")
    if counts is None:
        return out.withColumn("rows_loaded", F.lit(0).cast("long"))
    return (out.join(counts, "source_file", "left")
            .select("source_file", "folder",
                    F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded")))


# delivered CSV files ------------------------------------------------------------------

def load_csv_deliveries(lake: Lakehouse, paths, layout: Layout,
                        at: datetime | None = None) -> DataFrame:
    """Load delivered CSV files into ``<bronze table>_csv``, keeping malformed lines.

    Fields are bound by position; a line with too few or too many fields
    keeps its whole raw text in ``_corrupt_record`` instead of being padded or
    truncated silently. The parsed lines are stored before anything filters
    on the corrupt column, as Spark requires for that column.
    """
    from taxilake.sources.readers import CORRUPT_COLUMN, csv_scan_raw
    scanned = csv_scan_raw(lake.spark, paths, layout, with_source_file=True, corrupt_column=True)
    rows = audit_stamp(scanned.select("source_file", *layout.fields, CORRUPT_COLUMN), layout, at)
    return lake.write(rows, BRONZE_LAYER, f"{layout.bronze_table}_csv")


def malformed_lines(bronze_csv: DataFrame) -> DataFrame:
    """Stored lines whose field count did not match their layout."""
    from taxilake.sources.readers import CORRUPT_COLUMN
    return bronze_csv.where(F.col(CORRUPT_COLUMN).isNotNull())
