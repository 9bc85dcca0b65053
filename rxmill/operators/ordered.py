"""Ordered window operations that scale to groups of any size.

A standard window sorts each group in one task. Here, large groups are range-partitioned into
consecutive slices that are windowed independently. Only one or two rows per slice are combined
to propagate values across slice boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.operators.joins import join_null_safe, materialize_with_size
from rxmill.operators.skew import (
    transform_by_group_size,
    spread_by,
    range_partition_evenly,
)
from rxmill.sources.scratch import checkpoint

_SLICE_COLUMN = "_slice"


def _with_slice_id(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Range-partition the rows and add a slice id that increases with each group's sort order."""
    return range_partition_evenly(df, *keys, *order_by).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the group's next row (null for the last row)."""

    def lead_over(
        *partition_cols: str, by: Sequence[Column | str] = order_by
    ) -> Column:
        return F.lead(F.struct(*columns)).over(
            Window.partitionBy(*partition_cols).orderBy(*by)
        )

    def add_next_unsliced(subset: DataFrame) -> DataFrame:
        return subset.withColumn("next", lead_over(*keys))

    def add_next_sliced(subset: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
        )
        is_interior = (F.col("_position") > 1) & F.col("next").isNotNull()
        # The first and last rows of every slice have a null `_inside`, which makes them adjacent.
        next_across_slices = lead_over(
            *keys, "_inside", by=[_SLICE_COLUMN, "_position"]
        )
        return (
            _with_slice_id(subset, keys, order_by)
            .transform(spread_by, *keys, _SLICE_COLUMN)
            .withColumns(
                {"next": lead_over(*keys, _SLICE_COLUMN), "_position": row_number}
            )
            .withColumn("_inside", F.when(is_interior, F.col(_SLICE_COLUMN)))
            .transform(spread_by, *keys, "_inside")
            .withColumn("next", F.coalesce("next", next_across_slices))
            .drop(_SLICE_COLUMN, "_position", "_inside")
        )

    return transform_by_group_size(df, keys, add_next_unsliced, add_next_sliced)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of a non-null ``amount`` per group, including the current row.

    If ``keys`` is empty, the whole table is one group. ``order_by`` should have no ties.
    """
    sliced = checkpoint(_with_slice_id(df, keys, order_by))
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
        F.coalesce(F.sum(F.sum(amount)).over(preceding_slices), F.lit(0)).alias(
            "_carried"
        )
    )
    running_window = (
        Window.partitionBy(*keys, _SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = sliced.withColumn(output_col, F.sum(amount).over(running_window))
    return (
        join_null_safe(
            local_totals,
            materialize_with_size(slice_offsets).for_join(),
            [*keys, _SLICE_COLUMN],
        )
        .withColumn(output_col, F.col(output_col) + F.col("_carried"))
        .drop(_SLICE_COLUMN, "_carried")
    )


def with_ranks(
    df: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, str],
    row_numbers: Mapping[str, Sequence[Column]],
) -> DataFrame:
    """Add 1-based ranks and row numbers within each group.

    Args:
        ranks: Maps each output column to the measure to rank by, descending with nulls last. Ties
            share a rank and leave a gap.
        row_numbers: Maps each output column to a sort order with no ties.
    """

    def rank_unsliced(subset: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        return subset.withColumns(
            {
                name: F.rank().over(window.orderBy(F.desc(by)))
                for name, by in ranks.items()
            }
            | {
                name: F.row_number().over(window.orderBy(*by))
                for name, by in row_numbers.items()
            }
        )

    def rank_sliced(subset: DataFrame) -> DataFrame:
        ranked = subset
        for name, order_by in row_numbers.items():
            ranked = with_running_total(ranked, keys, order_by, F.lit(1), name)
        for name, measure in ranks.items():
            tie_counts = subset.groupBy(*keys, measure).agg(F.count("*").alias("_tied"))
            running_counts = with_running_total(
                tie_counts, keys, [F.desc(measure)], F.col("_tied"), name
            )
            rank_lookup = running_counts.withColumn(
                name, F.col(name) - F.col("_tied") + 1
            ).drop("_tied")
            ranked = join_null_safe(
                ranked, materialize_with_size(rank_lookup).for_join(), [*keys, measure]
            )
        return ranked.withColumns(
            {name: F.col(name).cast("int") for name in (*ranks, *row_numbers)}
        )

    return transform_by_group_size(df, keys, rank_unsliced, rank_sliced)
