"""Repairs, filters and key-based deduplication of typed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start: Column | str, end: Column | str, scale: int = 2) -> Column:
    """Whole epoch seconds from ``start`` to ``end`` over 60, rounded half-up."""
    secs = F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))
    return F.round(secs / 60, scale)


def repair_range(c: Column | str, lo, hi, if_null) -> Column:
    """NULL becomes ``if_null``; values in [lo, hi] are kept; others become NULL."""
    v = _col(c)
    return F.when(v.isNull(), F.lit(if_null)).when(v.between(lo, hi), v)


def positive_or_null(c: Column | str) -> Column:
    """Keep values above 0 (NaN counts as above every number); else NULL."""
    v = _col(c)
    return F.when(v > 0, v)


def non_negative_or_null(c: Column | str) -> Column:
    """Keep values at or above 0 (NaN included); else NULL."""
    v = _col(c)
    return F.when(v >= 0, v)


def filter_valid_interval(df: DataFrame, start: str, end: str, years: tuple[int, int]) -> DataFrame:
    """Keep rows with both times present, ``end`` after ``start``, start year in range."""
    s, e = F.col(start), F.col(end)
    return df.where(s.isNotNull() & e.isNotNull() & (e > s)
                    & F.year(s).between(years[0], years[1]))


def filter_ranges(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Keep rows whose columns lie within inclusive bounds; NULL fails; None is open."""
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        v = F.col(c)
        cond = cond & v.isNotNull()
        if lo is not None:
            cond = cond & (v >= lo)
        if hi is not None:
            cond = cond & (v <= hi)
    return df.where(cond)


def fill_unknown(df: DataFrame, sentinels: Mapping[str, object]) -> DataFrame:
    """Replace NULL keys with the unknown member's id; other values stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in sentinels.items()})


def dedup_by_key(df: DataFrame, key: str, order: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row whose ``order`` columns are smallest.

    ``order`` defaults to every other column in output order, which makes
    the survivor deterministic (NULLs sort first, NaN last). Expressed as a
    ``min`` over a struct so Spark combines rows map-side before the shuffle:
    repeated rows never travel, and one hot key never lands whole in a task.
    """
    others = [c for c in df.columns if c != key]
    order = list(order) if order is not None else others
    rest = [c for c in others if c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    out = df.groupBy(key).agg(best)
    return out.select(key, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(df.columns)


def pruned_dedup_by_key(df: DataFrame, key: str, rank: str) -> DataFrame:
    """One row per ``key``, that of the smallest ``rank``, without ``rank``.

    Every column is an aggregate of its own, so Catalyst drops those that the query does not
    read before the shuffle, and columns of fixed width aggregate by hash instead of by sort.
    Takes more room than ``dedup_by_key`` where most columns are read, as the rank goes with each.
    Rows of one key with equal ranks must be equal.
    """
    others = [c for c in df.columns if c not in (key, rank)]
    return df.groupBy(key).agg(*[F.min_by(c, rank).alias(c) for c in others])
