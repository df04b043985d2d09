"""Table summaries, previews and rankings with ties."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.session import state_root


def layer_summary(tables: Mapping[str, DataFrame], total_name: str = "total") -> DataFrame:
    """Row and column count per table, plus a total row (column count NULL)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).cast("int").alias("column_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    total = out.agg(F.sum("row_count").cast("long").alias("row_count")).select(
        F.lit(total_name).alias("table_name"), "row_count",
        F.lit(None).cast("int").alias("column_count"))
    return out.unionByName(total)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """``n`` rows of ``df``; ordered when it must be repeatable."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_with_ties(df: DataFrame, score: str, k: int, by: Sequence[str] = (),
                  rank_col: str = "rank") -> DataFrame:
    """Rows whose rank within ``by`` is at most ``k``, ties kept.

    rank = 1 + number of rows of the group with a strictly larger ``score``.
    The ranking runs over the distribution of scores (one row per group and
    distinct score), never over the rows themselves, so no task receives a
    whole group; the few surviving scores are joined back by broadcast.
    ``df`` (already aggregated, so bounded by its groups) is checkpointed
    first, since it is read twice and its lineage is usually the whole
    pipeline.
    """
    by = list(by)
    state_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    dist = df.groupBy(*by, score).agg(F.count(F.lit(1)).alias("_n"))
    higher = (Window.partitionBy(*by).orderBy(F.col(score).desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (dist.withColumn(rank_col, (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1)
                              .cast("int"))
              .where(F.col(rank_col) <= k).drop("_n"))
    return df.join(F.broadcast(ranked), [*by, score], "inner")
