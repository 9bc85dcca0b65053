"""Date and time expressions. None of them depends on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxmill.functions import ColumnOrName, as_column

_GREGORIAN_CUTOVER_YEAR = 1582


def date_literal(value: date | None) -> Column:
    """Build a literal for any date; ``F.lit`` rejects or shifts dates before the year 1583."""
    return F.lit(value and value.isoformat()).cast("date")


def is_between_dates(
    date_col: ColumnOrName, start: date | None, end: date | None
) -> Column:
    """Check whether a date is within an inclusive range. Safe for pre-Gregorian dates.

    Spark pushes filters down to Parquet in the hybrid Julian/Gregorian calendar, which skips ten
    days of 1582. Ranges starting in or before that year are therefore compared as epoch days,
    which prevents predicate pushdown.
    """
    operands = [as_column(date_col), date_literal(start), date_literal(end)]
    if start and start.year <= _GREGORIAN_CUTOVER_YEAR:
        operands = list(map(F.unix_date, operands))
    return operands[0].between(*operands[1:])


def month_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date_col, "month")


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Sunday on or before the date."""
    return F.date_sub(date_col, F.dayofweek(date_col) - 1)


def us_week_of_year(date_col: ColumnOrName) -> Column:
    """Return the week of the year (1 to 54). Weeks start on Sunday and 1 January is in week 1."""
    days_before_new_year = F.dayofweek(F.trunc(date_col, "year")) - 1
    return F.ceil((F.dayofyear(date_col) + days_before_new_year) / 7).cast("int")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def epoch_day(date_col: ColumnOrName) -> Column:
    """Return days since the Unix epoch as a long, so adding an ``int`` offset cannot overflow."""
    return F.unix_date(date_col).cast("long")


def whole_hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count complete hours between two ``timestamp_ntz`` values."""
    return (as_column(end) - as_column(start)).cast("interval hour").cast("long")
