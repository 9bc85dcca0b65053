"""Operators on half-open intervals of day numbers, ``[start, stop)``.

The input must have at most one interval per key and start, so the date range bounds the size of
every group. No operator explodes an interval into one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmill.operators.trends import cumulative_sum, time_series_window


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int = 0
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` days apart (gaps and islands).

    Returns:
        One row per merged interval: the keys, a 1-based ``spell`` number, ``start``, ``stop``, the
        count of source ``intervals`` and the preceding ``gap`` in days (null for the first).
    """
    window = time_series_window(keys, "start")
    previous_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_spell = F.coalesce(F.col("gap") > max_gap, F.lit(True))
    return (
        intervals.withColumn("gap", F.col("start") - previous_max_stop)
        .withColumn("spell", cumulative_sum(is_new_spell.cast("int"), window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.count("*").alias("intervals"),
            F.min_by("gap", "start").alias("gap"),
        )
    )


def shift_overlapping_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shift each interval forward until the key's earlier intervals end, preserving its length.

    The new stop is the cumulative length plus the cumulative idle days, and the idle days are a
    running maximum. Two window functions therefore replace the row-by-row recurrence.
    """
    window = time_series_window(keys, "start")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    length = F.col("_length")
    cumulative_length = F.col("_queued")
    return (
        intervals.withColumn("_length", F.col("stop") - F.col("start"))
        .withColumn("_queued", cumulative_sum(length, window))
        .withColumn(
            "stop",
            cumulative_length
            + F.max(F.col("start") - (cumulative_length - length)).over(running_window),
        )
        .withColumn("start", F.col("stop") - length)
        .drop("_length", "_queued")
    )


def find_overlaps(intervals: DataFrame, key: str, label_col: str) -> DataFrame:
    """Return each key's overlapping pairs: ``first`` and ``second`` labels and overlap ``days``.

    Intervals with the same label must be disjoint. An overlap begins when one interval starts while
    another is active, so each interval is only checked on the start days that it covers.
    Non-overlapping intervals are never paired.
    """
    starts = F.collect_set("start").over(Window.partitionBy(key))
    covered_starts = F.filter(
        "_starts", lambda day: (day >= F.col("start")) & (day < F.col("stop"))
    )
    is_starting = F.col("start") == F.col("_day")
    starting_intervals = F.collect_list(
        F.when(is_starting, F.struct(label_col, "stop"))
    )
    other = F.col("_starter")
    return (
        intervals.withColumn("_starts", starts)
        .select(
            key, label_col, "start", "stop", F.explode(covered_starts).alias("_day")
        )
        .withColumn(
            "_starters", starting_intervals.over(Window.partitionBy(key, "_day"))
        )
        .withColumn("_starter", F.explode("_starters"))
        .where(~is_starting | (F.col(label_col) < other[label_col]))
        .select(
            key,
            F.least(label_col, other[label_col]).alias("first"),
            F.greatest(label_col, other[label_col]).alias("second"),
            (F.least("stop", other["stop"]) - F.col("_day")).alias("days"),
        )
    )
