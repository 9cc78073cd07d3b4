"""Calendar helpers.

Look-back windows are computed as literal dates on the driver, so the filter reaches
the Parquet scan as a plain range and row groups outside it are skipped.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_months_to(day: dt.date, months: int) -> dt.date:
    """Shift a date by whole months; a day past the end of the target month clamps to its last day."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def since(col: Column, as_of: dt.date, years: int) -> Column:
    """True when ``col`` falls strictly after ``as_of`` minus ``12 * years`` months; no upper bound."""
    return col > F.lit(add_months_to(as_of, -12 * years))


def in_year(col: Column, year: int) -> Column:
    """Calendar-year test written as a half-open date range, so it pushes down to the scan."""
    return (col >= F.lit(dt.date(year, 1, 1))) & (col < F.lit(dt.date(year + 1, 1, 1)))


def month_diff(start: Column, end: Column) -> Column:
    """Number of month boundaries crossed from ``start`` to ``end`` (31 Jan to 1 Aug is 7)."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def weekday_name(col: Column) -> Column:
    """English weekday name, Monday to Sunday."""
    return F.date_format(col, "EEEE")


def month_label(col: Column) -> Column:
    """Month label in the form ``MM-yyyy``."""
    return F.date_format(col, "MM-yyyy")
