"""Incremental maintenance of silver and gold as new files land.

Batches of landed files are merged into silver by ``trip_id`` instead of
rebuilding silver from all of bronze. A trip already present keeps its row,
so a merge only appends: the batch's candidates, reduced to one row per
trip, minus the trips silver already holds. Merged files are recorded in a
ledger last of all, so a rerun skips only what is complete. A batch repeated
after a stop at any write inserts nothing twice, because the anti joins find
its trips and minutes present, and still updates dimension and fact, because
both follow the batch's candidates and not just the newly inserted trips.

After each batch the time dimension receives the batch's new minutes, and
the fact rewrites the year partitions from the batch's earliest pickup year
onward (a new trip renumbers every later ``fact_id``); earlier partitions
keep their files.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.operators.sequence import with_gap_free_ids
from taxilake.operators.star import broadcast_if_small
from taxilake.plans import gold, silver
from taxilake.sources.lakehouse import Lakehouse
from taxilake.sources.layouts import ZONE

log = logging.getLogger(__name__)

SILVER_LAYER = "silver"
GOLD_LAYER = "gold"
SILVER_TABLE = "silver_trips"
LEDGER_TABLE = "silver_merge_ledger"
BATCH_GROWTH = 3


@dataclass
class MergeOptions:
    files_per_batch: int = 3  # at least
    update_time_dimension: bool = False
    refresh_fact: bool = False


def file_batches(deliveries: DataFrame, lines: DataFrame, files_per_batch: int,
                 merged: Collection[str] = ()) -> list[list[str]]:
    """Zone-folder files not yet ``merged``, in landing order (ties by name), grouped into batches.

    A batch takes ``files_per_batch`` files, or ``BATCH_GROWTH`` times as many as were merged
    before it if those are more. So a long backlog needs few batches, and all that they read and
    rewrite of the stored tables grows with the backlog, not with its square.

    Files with lines but no delivery row come last, in name order. Only file
    names reach the driver, never rows.
    """
    delivered = (deliveries.where(F.col("folder") == ZONE.folder)
                 .select("source_file", "landed_at"))
    present = lines.select("source_file").distinct()
    ordered = (present.join(delivered, "source_file", "left")
               .orderBy(F.col("landed_at").asc_nulls_last(), "source_file")
               .select("source_file").collect())
    names = [r["source_file"] for r in ordered if r["source_file"] not in merged]
    batches, taken = [], 0
    while taken < len(names):
        size = max(files_per_batch, BATCH_GROWTH * (len(merged) + taken))
        batches.append(names[taken:taken + size])
        taken += size
    return batches


def _merged_files(lake: Lakehouse) -> set[str]:
    if not lake.exists(SILVER_LAYER, LEDGER_TABLE):
        return set()
    return {r["source_file"] for r in lake.read(SILVER_LAYER, LEDGER_TABLE)
            .select("source_file").collect()}


def merge_batch(lake: Lakehouse, lines: DataFrame, files: list[str]) -> DataFrame:
    """Merge the lines of ``files`` into silver; return the batch's trips, new or not (stored)."""
    picked = lines.where(F.col("source_file").isin(*files)).drop("source_file")
    batch = silver.silver_trips(picked).checkpoint(eager=True)
    if not lake.exists(SILVER_LAYER, SILVER_TABLE):
        lake.write(batch, SILVER_LAYER, SILVER_TABLE, mode="append")
        return batch
    # a trip's id holds its pickup time, so its repeats lie in the batch's own span
    span = batch.agg(F.min("pickup_datetime").alias("a"), F.max("pickup_datetime").alias("b")).first()
    # the table's files were listed when it was read, so the append's own do not count as present
    present = (lake.read(SILVER_LAYER, SILVER_TABLE)
               .where(F.col("pickup_datetime").between(F.lit(span["a"]), F.lit(span["b"])))
               .select("trip_id"))
    # few trips come twice: looking those up by id alone spares a shuffle of all other columns
    repeated = batch.select("trip_id").join(present, "trip_id", "left_semi").persist()
    try:
        inserted = batch.join(broadcast_if_small(repeated), "trip_id", "left_anti")
        lake.write(inserted, SILVER_LAYER, SILVER_TABLE, mode="append")
    finally:
        repeated.unpersist()
    return batch


def record_merged(lake: Lakehouse, files: list[str]) -> None:
    """Note ``files`` as merged, once everything that follows from them is stored."""
    ledger = lake.spark.range(1, numPartitions=1).select(F.explode(F.lit(files)).alias("source_file"),
                                                         F.current_timestamp().alias("merged_at"))
    lake.write(ledger, SILVER_LAYER, LEDGER_TABLE, mode="append")


def append_new_minutes(lake: Lakehouse, batch: DataFrame) -> None:
    """Append minutes of ``batch`` pickups that the time dimension lacks."""
    minutes = gold.dim_datetime(batch)
    if lake.exists(GOLD_LAYER, "dim_datetime"):
        known = lake.read(GOLD_LAYER, "dim_datetime").select("datetime_id")
        minutes = minutes.join(known, "datetime_id", "left_anti")
    minutes = minutes.checkpoint(eager=True)
    lake.write(minutes.orderBy("year", "datetime_id"), GOLD_LAYER, "dim_datetime",
               mode="append", partition_by=["year"])


def refresh_fact(lake: Lakehouse, batch: DataFrame) -> int | None:
    """Rewrite fact partitions from the batch's earliest pickup year onward.

    Ids of earlier years cannot change, so numbering restarts after the
    number of fact rows stored for those years. Returns the first year
    rewritten (None for a batch without trips).
    """
    first = batch.agg(F.min(F.year("pickup_datetime")).alias("y")).first()["y"]
    if first is None:
        return None
    offset = 0
    if lake.exists(GOLD_LAYER, "fact_trips"):
        offset = lake.read(GOLD_LAYER, "fact_trips").where(F.col("year") < first).count()
    current = lake.read(SILVER_LAYER, SILVER_TABLE).where(F.year("pickup_datetime") >= first)
    rows = gold.fact_rows(current)
    numbered = with_gap_free_ids(rows, gold.FACT_SORT, "fact_id", start=offset + 1)
    lake.write(gold.clustered_for_write(numbered.select(*gold.FACT_COLUMNS)), GOLD_LAYER,
               "fact_trips", partition_by=["year"], dynamic_partitions=True)
    return first


def merge_new_files(lake: Lakehouse, lines: DataFrame, deliveries: DataFrame,
                    options: MergeOptions = MergeOptions()) -> int:
    """Merge every landed file not yet in the ledger, batch by batch, in landing order."""
    merged = 0
    for files in file_batches(deliveries, lines, options.files_per_batch, _merged_files(lake)):
        batch = merge_batch(lake, lines, files)
        if options.update_time_dimension:
            append_new_minutes(lake, batch)
        if options.refresh_fact:
            year = refresh_fact(lake, batch)
            log.info("fact rewritten from year %s", year)
        record_merged(lake, files)
        merged += len(files)
    return merged
