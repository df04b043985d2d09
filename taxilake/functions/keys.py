"""Keys computed from row content: content hashes and minute keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType, TimestampType

from taxilake.functions.parsing import TIME_FORMAT


def as_hash_text(c: Column, data_type) -> Column:
    """Write a typed value as text for hashing.

    Times as ``yyyy-MM-dd HH:mm:ss``, integers in plain digits, doubles in
    shortest round-trip form (``2.5``, ``10.0``, ``1.0E7``, ``1.0E-4``, ``NaN``),
    which is Spark's own double-to-string cast.
    """
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.date_format(c, TIME_FORMAT)
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.cast("string")
    return c.cast("string")


def content_hash(parts: Sequence[Column], sep: str = "") -> Column:
    """Lowercase hex MD5 of the parts joined by ``sep``, each NULL part as ''.

    With the default empty separator different part tuples can share a hash
    (``1|23`` and ``12|3``); pass a separator to avoid that.
    """
    return F.md5(F.concat_ws(sep, *[F.coalesce(p, F.lit("")) for p in parts]))


def minute_key(ts: Column | str) -> Column:
    """The minute of a timestamp as the number yyyyMMddHHmm (integer arithmetic)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(t).cast("long") * 100_000_000 + F.month(t) * 1_000_000
            + F.dayofmonth(t) * 10_000 + F.hour(t) * 100 + F.minute(t))


def minute_of_key(key: Column | str) -> Column:
    """The timestamp of a yyyyMMddHHmm minute key."""
    k = F.col(key) if isinstance(key, str) else key

    def part(div: int, mod: int) -> Column:
        return (F.floor(k / div) % mod).cast("int")

    return F.make_timestamp(part(100_000_000, 100_000), part(1_000_000, 100),
                            part(10_000, 100), part(100, 100), part(1, 100), F.lit(0))
