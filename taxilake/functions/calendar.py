"""Calendar attributes and time bands of a timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours counted as rush hour, on any day of the week.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)
# Time-of-day bands by hour: (label, first hour, last hour); later hours fall
# to the last label.
TIME_OF_DAY_BANDS = (("madrugada", 0, 5), ("mañana", 6, 11), ("tarde", 12, 17))
TIME_OF_DAY_OTHERWISE = "noche"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_of_day(hour: Column) -> Column:
    expr = None
    for label, lo, hi in TIME_OF_DAY_BANDS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(TIME_OF_DAY_OTHERWISE)


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """Calendar attributes of ``ts`` by output name.

    ``day_of_week`` is 1 for Sunday to 7 for Saturday; month and day names are
    the full English names. A NULL time yields NULL parts and the last
    time-of-day band, as a CASE without a match would.
    """
    t = _col(ts)
    hour = F.hour(t)
    dow = F.dayofweek(t)
    return {
        "year": F.year(t),
        "quarter": F.quarter(t),
        "month": F.month(t),
        "month_name": F.date_format(t, "MMMM"),
        "day": F.dayofmonth(t),
        "hour": hour,
        "minute": F.minute(t),
        "day_of_week": dow,
        "day_name": F.date_format(t, "EEEE"),
        "is_weekend": dow.isin(1, 7),
        "is_rush_hour": hour.isin(*RUSH_HOURS),
        "time_of_day": time_of_day(hour),
        "date_only": F.to_date(t),
    }
