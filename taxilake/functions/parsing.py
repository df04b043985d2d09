"""Lenient and strict parsing of raw text fields.

Raw trip fields arrive as text. A malformed value must become NULL rather
than fail the job (the lenient path), or fail it on purpose (the strict
path). Both are built from JVM-side expressions only, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, as $ also matches before a final newline.
# Optional sign and digits, checked after trimming spaces.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Optional sign, digits with an optional fraction, optional exponent; or NaN.
DECIMAL_PATTERN = r"^([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN)\z"
# Calendar time written as yyyy-MM-dd HH:mm:ss.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (only the space character)."""
    return F.trim(_col(c))



def parse_int(c: Column | str) -> Column:
    """Parse to a 32-bit integer; anything else, overflow included, is NULL.

    ``' 2'`` and ``'01'`` give 2 and 1; ``'1.0'``, ``'x'`` and ``''`` give NULL.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_long(c: Column | str) -> Column:
    t = trim_spaces(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))



def parse_double(c: Column | str) -> Column:
    """Parse a decimal number (sign, fraction, exponent) or NaN to a double."""
    t = trim_spaces(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Parse the decimal text exactly, without a detour through binary."""
    t = trim_spaces(c)
    return F.when(t.rlike(DECIMAL_PATTERN) & (t != "NaN"),
                  t.try_cast(f"decimal({precision},{scale})"))


def parse_time(c: Column | str) -> Column:
    """Parse a valid calendar ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp.

    Impossible dates such as ``0000-00-00 00:00:00`` or ``2017-13-45 ...``
    give NULL. The session time zone must be UTC.
    """
    t = _col(c)
    return F.when(t.rlike(TIME_PATTERN), t.try_cast("timestamp"))


def strict(parsed: Column, raw: Column | str, name: str) -> Column:
    """Fail the job when ``raw`` is present but ``parsed`` is NULL.

    Independent of the ANSI setting: ``raise_error`` always raises.
    """
    r = _col(raw)
    return F.when(r.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"malformed value in {name}: "), r))
                  ).otherwise(parsed)
