"""Joining a fact to its dimensions.

Dimensions are joined with a left join, so the fact's row count never
changes. A dimension holding a key more than once is reduced to one row per
key first. A dimension is broadcast only after its row count has been
checked against a limit; beyond it Spark picks the join strategy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.operators.clean import dedup_by_key

BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def one_row_per_key(dim: DataFrame, key: str) -> DataFrame:
    """Keep one row per key (the smallest by the remaining columns)."""
    return dedup_by_key(dim.where(F.col(key).isNotNull()), key)


def star_join(fact: DataFrame, dim: DataFrame, fk: str, pk: str,
              attributes: Mapping[str, str] | Sequence[str],
              max_broadcast_rows: int = BROADCAST_MAX_ROWS,
              known_small: bool = False) -> DataFrame:
    """Attach ``attributes`` of ``dim`` along ``fact.fk = dim.pk``.

    ``attributes`` maps output names to dimension columns (a list keeps names).
    ``known_small`` marks a dimension whose size is fixed in code (literal
    rows), which is broadcast without counting it first.
    """
    if not isinstance(attributes, Mapping):
        attributes = {a: a for a in attributes}
    sources = list(dict.fromkeys(attributes.values()))
    side = one_row_per_key(dim.select(pk, *sources), pk)
    side = side.select(F.col(pk).alias("_dim_key"),
                       *[F.col(src).alias(out) for out, src in attributes.items()])
    side = F.broadcast(side) if known_small else broadcast_if_small(side, max_broadcast_rows)
    return fact.join(side, F.col(fk) == F.col("_dim_key"), "left").drop("_dim_key")


def role_playing_join(fact: DataFrame, dim: DataFrame, pk: str,
                      roles: Mapping[str, str], attributes: Mapping[str, str],
                      max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``dim`` once per role; ``roles`` maps a prefix to the fact key.

    Attribute ``name`` of role ``pu`` is written ``pu_name``.
    """
    sources = list(dict.fromkeys(attributes.values()))
    side = one_row_per_key(dim.select(pk, *sources), pk)
    small = side.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    out = fact
    for prefix, fk in roles.items():
        role = side.select(F.col(pk).alias("_dim_key"),
                           *[F.col(src).alias(f"{prefix}_{name}") for name, src in attributes.items()])
        role = F.broadcast(role) if small else role
        out = out.join(role, F.col(fk) == F.col("_dim_key"), "left").drop("_dim_key")
    return out
