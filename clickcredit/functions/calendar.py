"""Calendar labels of the dashboard reports.

Labels are zero-padded strings.  The week label counts seven-day blocks from
1 January of the date's own year, ``(day of year - 1) div 7 + 1``, so
2023-12-31 is ``'53'`` and 2024-01-01 is ``'01'``; it is not the ISO week.
Every label of a null date is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(ts) -> Column:
    """Calendar date of a timestamp, time of day dropped."""
    return F.to_date(_col(ts))


def week_label(day) -> Column:
    """Seven-day block of the year, '01' to '53'."""
    block = F.floor((F.dayofyear(_col(day)) - 1) / 7) + 1
    return F.lpad(block.cast("string"), 2, "0")


def week_start(day) -> Column:
    """First day of the week block that contains ``day``."""
    d = _col(day)
    first_of_year = F.trunc(d, "year")
    return F.date_add(first_of_year, ((F.dayofyear(d) - 1) / 7).cast("int") * 7)


def day_label(day) -> Column:
    """Day of month, '01' to '31'."""
    return F.date_format(_col(day), "dd")


def month_label(day) -> Column:
    """Month number, '01' to '12'."""
    return F.date_format(_col(day), "MM")


def year_label(day) -> Column:
    """Four-digit calendar year."""
    return F.lpad(F.year(_col(day)).cast("string"), 4, "0")


def clock_hour(c) -> Column:
    """Start of the hour on the clock, whatever the session's time zone."""
    c = F.col(c) if isinstance(c, str) else c
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), zero, zero)
