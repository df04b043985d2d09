"""Typing and conforming raw text columns.

``cast_columns`` renames and types raw text; ``conform_schema`` aligns one
layout generation to a common shape so generations can be unioned by name.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxilake.functions import parsing

# Parsers by target kind; text stays as it is.
PARSERS = {
    "int": parsing.parse_int,
    "long": parsing.parse_long,
    "double": parsing.parse_double,
    "timestamp": parsing.parse_time,
    "string": lambda c: (F.col(c) if isinstance(c, str) else c).cast("string"),
}


def typed(source: str, kind: str, strict: bool = False) -> Column:
    """The typed value of raw column ``source``.

    Lenient by default: malformed text gives NULL. With ``strict`` a present
    but malformed value fails the job, whatever the ANSI setting.
    """
    parsed = PARSERS[kind](source)
    if strict and kind != "string":
        parsed = parsing.strict(parsed, source, source)
    return parsed


def cast_columns(df: DataFrame, spec: Mapping[str, tuple[str, str]],
                 strict: Iterable[str] = (), keep: Iterable[str] = ()) -> DataFrame:
    """Rename and type raw text: ``{target: (source, kind)}``.

    Columns named in ``strict`` (targets) fail the job on malformed values;
    the rest turn malformed values into NULL. ``keep`` carries raw columns
    through unchanged, ahead of the typed ones.
    """
    strict = set(strict)
    cols = [F.col(c) for c in keep]
    cols += [typed(src, kind, target in strict).alias(target)
             for target, (src, kind) in spec.items()]
    return df.select(*cols)


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute ``df``'s columns once per row before later filters use them.

    Catalyst pushes filters below projections by substituting the projected
    expressions, so a filter on a parsed column would parse the raw text
    again for every predicate that mentions it. Passing the row through a
    one-row ``inline`` keeps the filters above the parse.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def conform_schema(df: DataFrame, target: StructType, mapping: Mapping[str, str] | None = None,
                   constants: Mapping[str, object] | None = None) -> DataFrame:
    """Select ``target``'s columns in order from ``df``.

    ``mapping`` renames source columns to target names; target columns absent
    from ``df`` become typed NULLs; ``constants`` fill tag columns.
    """
    mapping = dict(mapping or {})
    constants = dict(constants or {})
    renamed = {mapping.get(c, c): c for c in df.columns}
    cols = []
    for field in target.fields:
        if field.name in constants:
            cols.append(F.lit(constants[field.name]).cast(field.dataType).alias(field.name))
        elif field.name in renamed:
            cols.append(F.col(renamed[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def union_generations(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Positional bag union of batches that share one schema."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out
