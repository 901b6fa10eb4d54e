"""Calendar attributes of a date as native expressions.

Spark's ``dayofweek`` starts on Sunday and ``monthname`` abbreviates, so the
calendar is built from ``weekday`` (Monday = 0) and full-name date patterns.
The year stays the calendar year while the week is the ISO 8601 week.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """The date as the integer yyyymmdd."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_day_of_week(c: str | Column) -> Column:
    """ISO weekday: Monday = 1 to Sunday = 7."""
    return (F.weekday(_col(c)) + 1).cast("int")


def calendar_fields(c: str | Column) -> dict[str, Column]:
    """The calendar dimension's columns for the date column ``c``, by name."""
    d = _col(c)
    dow = iso_day_of_week(d)
    return {
        "date_key": date_key(d),
        "full_date": d,
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
        "year": F.year(d),
        "week_of_year": F.weekofyear(d),
        "day_of_week": dow,
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": dow >= 6,
    }


def calendar_columns(c: str | Column) -> list[Column]:
    return [col.alias(name) for name, col in calendar_fields(c).items()]
