"""Gap-free surrogate ids in a global sort order, without a single-task sort.

A window with no partition would move every row to one task. Instead rows are
range-partitioned on the sort key (with a unique tiebreaker, so a hot key is
split too), sorted within partitions and given a per-partition position.
The stored result is checkpointed so that counting and numbering read the
same rows. Per-partition counts form a table with one row per partition,
whose running sum gives each partition's offset; that table's size is the
partition count, so broadcasting it is safe at any data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.session import state_root

_POSITION_BITS = 33


def with_gap_free_ids(df: DataFrame, order: Sequence[str], id_col: str,
                      num_partitions: int | None = None, start: int = 1) -> DataFrame:
    """Add ``id_col`` = ``start`` .. ``start`` + N - 1 in ascending ``order``.

    ``order`` must identify rows uniquely for the ids to be reproducible.
    """
    spark = df.sparkSession
    state_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_rowpos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_rowpos"), _POSITION_BITS)
    pos = F.col("_rowpos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = (ranged.withColumn("_part", part)
           .join(F.broadcast(offsets), "_part")
           .withColumn(id_col, (F.col("_offset") + pos + F.lit(start)).cast("long")))
    return out.drop("_part", "_offset", "_rowpos")
