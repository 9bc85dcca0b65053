"""Z-score outlier detection for monetary amounts within groups.

Sums and sums of squares are computed in integer cents. They are exact, so results do not depend on
partitioning, and a constant group has a standard deviation of exactly zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.functions.numbers import ratio
from rxmill.operators.joins import join_null_safe, materialize_with_size
from rxmill.operators.quality import any_of, union_all
from rxmill.sources.scratch import stage

# Prevents floating-point error from flagging a value that is exactly at the threshold.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


def _moment_aggregates(amount_col: str, weight: Column) -> dict[str, Column]:
    """Aggregates for the count, sum and sum of squares of a ``decimal(12,2)`` amount, in cents."""
    cents = (F.col(amount_col) * 100).cast("decimal(12,0)")
    return {
        "_size": F.sum(weight),
        "_sum": F.sum(cents * weight),
        "_squares": F.sum(cents * cents * weight),
    }


def _named(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _with_mean_and_stddev(moments_df: DataFrame) -> DataFrame:
    """Add the mean (``_centre`` + ``_offset``) and sample standard deviation (``_deviation``).

    ``_centre`` is the mean rounded to whole cents. Centring on it avoids precision loss when the
    values are large and close together.
    """
    count, total = F.col("_size"), F.col("_sum")
    centre = F.try_divide(total, count).cast("decimal(13,0)")
    residual = total - centre * count
    offset = ratio(residual, count)
    sum_sq_dev = (F.col("_squares") - centre * (total + residual)).cast(
        "double"
    ) - residual * offset
    return moments_df.withColumns(
        {
            "_centre": (centre / 100).cast("decimal(13,2)"),
            "_offset": offset / 100,
            "_deviation": F.sqrt(ratio(sum_sq_dev, count - 1)) / 100,
        }
    )


def _z_score(amount_col: str) -> Column:
    diff_from_mean = (F.col(amount_col) - F.col("_centre")).cast("double") - F.col(
        "_offset"
    )
    return ratio(diff_from_mean, "_deviation")


def _is_outlier(amount_col: str, threshold: float) -> Column:
    return F.abs(_z_score(amount_col)) > threshold * _ROUNDING_TOLERANCE_FACTOR


def find_outliers(
    df: DataFrame, keys: Sequence[str], amount_col: str, threshold: float
) -> DataFrame:
    """Return rows whose signed, per-group ``z_score`` exceeds ``threshold`` in absolute value."""
    non_null_df = df.where(F.col(amount_col).isNotNull())
    group_stats = materialize_with_size(
        _with_mean_and_stddev(
            non_null_df.groupBy(*keys).agg(
                *_named(_moment_aggregates(amount_col, F.lit(1)))
            )
        )
    )
    return (
        join_null_safe(non_null_df, group_stats.for_join(), keys)
        .where(_is_outlier(amount_col, threshold))
        .select(*df.columns, _z_score(amount_col).alias("z_score"))
    )


def _sigma_clip_pass(
    counts_df: DataFrame,
    stats_df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    threshold: float,
) -> DataFrame:
    """Run one clipping pass and return updated statistics for the groups that had outliers.

    ``_floor`` and ``_ceiling`` are exclusive bounds, set to the innermost amounts clipped so far.
    Only newly clipped amounts are aggregated, and their moments are subtracted from the group's.
    """
    value = F.col(amount_col)
    is_below_mean = _z_score(amount_col) < 0
    is_clipped = any_of([value <= F.col("_floor"), value >= F.col("_ceiling")])
    outlier_moments = _moment_aggregates(amount_col, F.col("_copies"))
    updated_aggs = {
        name: F.max(name) - moment for name, moment in outlier_moments.items()
    } | {
        "_floor": F.max(F.when(is_below_mean, value).otherwise(F.col("_floor"))),
        "_ceiling": F.min(F.when(~is_below_mean, value).otherwise(F.col("_ceiling"))),
        "passes": F.max("passes") + 1,
    }
    outliers_df = join_null_safe(counts_df, stats_df, keys).where(
        ~is_clipped & _is_outlier(amount_col, threshold)
    )
    return _with_mean_and_stddev(outliers_df.groupBy(*keys).agg(*_named(updated_aggs)))


def sigma_clipped_ranges(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    threshold: float,
    max_passes: int,
) -> DataFrame:
    """Iteratively remove outliers (sigma clipping) and return summary statistics per group.

    The input is scanned once and aggregated to counts per distinct amount. A group converges as
    soon as a pass removes nothing from it, and is excluded from later passes.

    Returns:
        The keys, the number of ``passes`` that removed rows, ``removed_rows``, ``kept_rows``, and
        the ``mean_value`` and ``stddev_value`` of the retained amounts.
    """
    non_null_df = df.where(F.col(amount_col).isNotNull())
    counts_df = stage(
        non_null_df.groupBy(*keys, amount_col).agg(F.count("*").alias("_copies"))
    )
    unbounded = F.lit(None).cast(df.schema[amount_col].dataType)
    initial_state = {"_floor": unbounded, "_ceiling": unbounded, "passes": F.lit(0)}
    moments_df = counts_df.groupBy(*keys).agg(
        *_named(_moment_aggregates(amount_col, F.col("_copies")) | initial_state)
    )

    history = [materialize_with_size(_with_mean_and_stddev(moments_df))]
    while history[-1].size and len(history) <= max_passes:
        history.append(
            materialize_with_size(
                _sigma_clip_pass(
                    counts_df, history[-1].for_join(), keys, amount_col, threshold
                )
            )
        )
    return (
        union_all(group_stats.rows for group_stats in history)
        .groupBy(*keys)
        .agg(
            F.max("passes").alias("passes"),
            (F.max("_size") - F.min("_size")).alias("removed_rows"),
            F.min("_size").alias("kept_rows"),
            F.max_by(F.col("_centre") + F.col("_offset"), "passes").alias("mean_value"),
            F.max_by("_deviation", "passes").alias("stddev_value"),
        )
    )
