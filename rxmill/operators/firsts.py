"""Operators that select or flag the first row per key, or select the top k groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.operators.skew import (
    transform_by_group_size,
    get_shuffle_partitions,
    spread_by,
)

_SALTS_PER_SHUFFLE_PARTITION = 8


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last. Spark sorts nulls first by default."""
    return [F.asc_nulls_last(column) for column in columns]


def _is_first_row(keys: Sequence[str], order_by: Sequence[Column]) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys form a group.

    Spark also applies the limit before the shuffle (a partial ``WindowGroupLimit``), so each
    input task shuffles only one row for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .where(F.col("_position") == 1)
        .drop("_position")
    )


def flag_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], flag_col: str
) -> DataFrame:
    """Keep all rows and add ``flag_col``, true on exactly one per key: the first by ``order_by``.

    Hot keys are salted, and only the first row of each salt bucket is compared in a single task.
    The salt hashes the input partition id along with the row, so exact duplicates are spread too.
    """
    num_salts = get_shuffle_partitions(df) * _SALTS_PER_SHUFFLE_PARTITION
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), F.lit(num_salts))

    def flag_unsalted(subset: DataFrame) -> DataFrame:
        return subset.withColumn(flag_col, _is_first_row(keys, order_by))

    def flag_salted(subset: DataFrame) -> DataFrame:
        salted_keys = [*keys, "_lane"]
        final_keys = [*keys, "_lost_in"]
        return (
            subset.withColumn("_lane", salt)
            .transform(spread_by, *salted_keys)
            .withColumn(
                "_lost_in",
                F.when(~_is_first_row(salted_keys, order_by), F.col("_lane")),
            )
            .transform(spread_by, *final_keys)
            .withColumn(
                flag_col,
                F.col("_lost_in").isNull() & _is_first_row(final_keys, order_by),
            )
            .drop("_lane", "_lost_in")
        )

    return transform_by_group_size(df, keys, flag_unsalted, flag_salted)


def top_k_groups(
    df: DataFrame, key: str, amount_col: str, total_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` groups by sum of ``amount_col``, breaking ties by ascending key."""
    totals = df.groupBy(key).agg(F.sum(amount_col).alias(total_col))
    return totals.orderBy(
        F.desc_nulls_last(total_col), *ascending_nulls_last(key)
    ).limit(k)
