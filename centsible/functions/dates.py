"""Calendar helpers: month buckets, report windows, weekday and fiscal labels.

Month filters are always written as closed-open date ranges on the raw column,
so Parquet row-group statistics and month partitions can prune the scan
(a ``trunc`` around the column would hide it from the pushdown).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2025, 10, 15)


def as_date(value: dt.date | str | None) -> dt.date:
    """Normalise an ``as_of`` argument; ``None`` means the default reporting date."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(c: Column) -> Column:
    """First day of the calendar month of a date column."""
    return F.trunc(c, "MM")


def first_of_month(day: dt.date) -> dt.date:
    return day.replace(day=1)


def add_months(day: dt.date, n: int) -> dt.date:
    """Calendar month arithmetic on the first of a month."""
    m = day.year * 12 + (day.month - 1) + n
    return dt.date(m // 12, m % 12 + 1, 1)


def month_bounds(as_of: dt.date | str | None) -> tuple[dt.date, dt.date]:
    """``[first day of as_of's month, first day of the next month)``."""
    start = first_of_month(as_date(as_of))
    return start, add_months(start, 1)


def in_month(c: Column, as_of: dt.date | str | None) -> Column:
    """Booked in as_of's calendar month, all its days included."""
    lo, hi = month_bounds(as_of)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def day_of_week(c: Column) -> Column:
    """Weekday number with Sunday 0 to Saturday 6."""
    return F.dayofweek(c) - 1


def day_name(c: Column) -> Column:
    """English full weekday name, blank-padded on the right to 9 characters."""
    return F.rpad(F.date_format(c, "EEEE"), 9, " ")


def month_name(c: Column) -> Column:
    """English full month name, blank-padded on the right to 9 characters."""
    return F.rpad(F.date_format(c, "MMMM"), 9, " ")


def fiscal_labels(c: Column, start_month: int) -> dict[str, Column]:
    """Fiscal year (named for the year it ends in), quarter and period of a date."""
    if not 1 <= start_month <= 12:
        raise ValueError("start_month must be 1 to 12")
    m, y = F.month(c), F.year(c)
    period = F.pmod(m - start_month, F.lit(12)) + 1
    quarter = F.floor((period - 1) / 3).cast("int") + 1
    year = (F.when((F.lit(start_month) > 1) & (m >= start_month), y + 1).otherwise(y)) if start_month > 1 else y
    return {
        "fiscal_year": year.cast("int"),
        "fiscal_quarter": quarter.cast("int"),
        "fiscal_period": period.cast("int"),
    }
