"""Code mappings: free text to codes, and values to category groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_codes(c: Column, mapping: Mapping[str, int], default: int | None) -> Column:
    """Map trimmed, upper-cased text to a code; anything else gives ``default``.

    NULL text falls to the default as well.
    """
    key = F.upper(F.trim(c))
    expr = None
    for text, code in mapping.items():
        cond = key == F.lit(text)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default).cast("int")) if expr is not None else F.lit(default)


def group_values(c: Column, groups: Mapping[str, Sequence[str]], default: str) -> Column:
    """Case-sensitive grouping of exact values; unlisted values and NULL give ``default``."""
    expr = None
    for label, members in groups.items():
        cond = c.isin(*members)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
