"""Arithmetic expressions. Division by zero returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxmill.functions import ColumnOrName, as_column


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to the given bounds; null becomes the lower bound."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles; decimal division can keep as few as six decimal places."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``."""
    return ratio(as_column(part).cast("double") * 100, total)


def growth_rate(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the relative change as a fraction of the previous value."""
    return ratio(as_column(current) - as_column(previous), previous)


def rounded_ratio(numer: ColumnOrName, denom: ColumnOrName, scale: int) -> Column:
    """Divide two integers into a decimal, rounded half away from zero to ``scale`` <= 6 places.

    Rounding uses integer arithmetic, so floating-point error cannot round a value such as 1.005
    in the wrong direction.
    """
    numer, denom = (as_column(value).cast("decimal(28,0)") for value in (numer, denom))
    dividend = F.abs(numer) * (2 * 10**scale) + F.abs(denom)
    divisor = F.abs(denom) * 2
    unscaled = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    signed = F.when((numer < 0) != (denom < 0), -unscaled).otherwise(unscaled)
    return (signed / 10**scale).cast(f"decimal(34,{scale})")


def rounded_percent(part: ColumnOrName, total: ColumnOrName, scale: int) -> Column:
    """Return one integer as a percentage of another, rounded like `rounded_ratio`."""
    return rounded_ratio(as_column(part).cast("decimal(24,0)") * 100, total, scale)
