"""Window expressions for time series that are already aggregated to one row per period.

Series length is bounded by the number of calendar periods, so a plain window is safe. Frames count
observed periods: missing periods are skipped, not zero-filled. Null periods sort last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from rxmill.functions import ColumnOrName
from rxmill.functions.numbers import growth_rate, ratio
from rxmill.operators.firsts import ascending_nulls_last


def time_series_window(keys: Sequence[ColumnOrName], *period_cols: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered chronologically."""
    return Window.partitionBy(*keys).orderBy(*ascending_nulls_last(*period_cols))


def moving_mean(value_col: str, window: WindowSpec, periods: int) -> Column:
    """Return the mean of non-null values in the last ``periods`` rows, current row included."""
    frame = window.rowsBetween(1 - periods, 0)
    return ratio(F.sum(value_col).over(frame), F.count(value_col).over(frame))


def cumulative_sum(value_col: ColumnOrName, window: WindowSpec) -> Column:
    """Return the running total up to and including the current row."""
    return F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, 0))


def period_growth(value_col: str, window: WindowSpec) -> Column:
    """Return the growth rate from the previous row, or null if its value is missing or zero."""
    return growth_rate(value_col, F.lag(value_col).over(window))


def prior_year_value(value_col: str, keys: Sequence[str], month_col: str) -> Column:
    """Return the key's value exactly 12 calendar months earlier, or null if that row is missing."""
    month_index = F.year(month_col) * 12 + F.month(month_col)
    prior_year_window = (
        Window.partitionBy(*keys).orderBy(month_index).rangeBetween(-12, -12)
    )
    return F.when(month_index.isNotNull(), F.max(value_col).over(prior_year_window))


def share_of_group_total(value_col: str, *keys: str) -> Column:
    """Return the value as a fraction of its group's total."""
    return ratio(value_col, F.sum(value_col).over(Window.partitionBy(*keys)))
