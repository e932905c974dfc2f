"""Column expressions for dates and integer ``YYYYMMDD`` date keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.numeric import ColumnOrName, column


def date_key(date_col: ColumnOrName) -> Column:
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def key_year(key: ColumnOrName) -> Column:
    """Extract ``YYYY`` from a date key, even if the key is not a valid date."""
    return (column(key) / 10_000).cast("int")


def key_month(key: ColumnOrName) -> Column:
    """Extract ``YYYYMM`` from a date key, even if the key is not a valid date."""
    return (column(key) / 100).cast("int")


def age_in_years(birth_date: ColumnOrName, as_of: date) -> Column:
    """Return the difference in calendar years between `birth_date` and `as_of`, ignoring month and day."""
    return as_of.year - F.year(birth_date)
