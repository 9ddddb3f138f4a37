"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key_sql(d: str) -> str:
    """``yyyymmdd`` of a SQL date expression as a bigint; NULL stays NULL."""
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS BIGINT)"


def date_key(d: Column) -> Column:
    """``yyyymmdd`` as a bigint; NULL stays NULL."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def month_name(d: Column) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English weekday name, e.g. ``Sunday``."""
    return F.date_format(d, "EEEE")


def day_of_week(d: Column) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(d).cast("long")


def iso_week(d: Column) -> Column:
    """ISO-8601 week of the year, 1..53 (kept beside the calendar year)."""
    return F.weekofyear(d).cast("long")


def calendar_columns(d: Column) -> dict[str, Column]:
    """Every attribute of the date dimension, keyed by column name."""
    dow = day_of_week(d)
    return {
        "date_key": date_key(d),
        "full_date": d,
        "day_of_month": F.dayofmonth(d).cast("long"),
        "month_num": F.month(d).cast("long"),
        "month_name": month_name(d),
        "quarter_num": F.quarter(d).cast("long"),
        "year_num": F.year(d).cast("long"),
        "week_of_year": iso_week(d),
        "day_of_week_num": dow,
        "day_name": day_name(d),
        "is_weekend": dow.isin(1, 7),
    }


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, negative when ``end`` is earlier."""
    return F.datediff(end, start).cast("long")
