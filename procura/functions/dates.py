"""Calendar expressions on order dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(d: str | Column) -> Column:
    """Calendar month of a date as 'yyyy-MM'."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "yyyy-MM")


def month_index(d: str | Column) -> Column:
    """Months since year 0 (year * 12 + month - 1), for calendar-month arithmetic."""
    c = F.col(d) if isinstance(d, str) else d
    return F.year(c) * 12 + F.month(c) - 1


def epoch_day(d: str | Column) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(F.col(d) if isinstance(d, str) else d)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in whole days; null when either is null."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(a, b)
