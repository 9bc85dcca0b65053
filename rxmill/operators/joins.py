"""Helpers for joining rows to per-group aggregates.

Stored master tables need no special handling: Spark broadcasts them if their files are small, and
otherwise splits skewed shuffle partitions. It cannot know an aggregate's size before computing it,
though, and would shuffle the large side by default. These helpers measure the aggregate first.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from rxmill.sources.scratch import checkpoint_and_aggregate

_BYTES_PER_FIELD = 8


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality, consistent with ``groupBy``.

    Only the left side's keys are kept, so use inner and left joins only.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _field_bytes(column: StructField) -> Column:
    if isinstance(column.dataType, StringType | BinaryType):
        return (
            F.coalesce(F.octet_length(column.name).cast("long"), F.lit(0))
            + _BYTES_PER_FIELD
        )
    if isinstance(column.dataType, AtomicType):
        return F.lit(_BYTES_PER_FIELD)
    raise TypeError(f"cannot measure the nested column {column.name}")


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialized DataFrame and its estimated size in bytes."""

    rows: DataFrame
    size: int

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within `get_broadcast_threshold`.

        Larger DataFrames use a shuffle join, where adaptive execution splits skewed partitions.
        """
        can_broadcast = self.size <= get_broadcast_threshold(self.rows.sparkSession)
        return F.broadcast(self.rows) if can_broadcast else self.rows


def materialize_with_size(df: DataFrame) -> SizedDataFrame:
    """Checkpoint a DataFrame and estimate its size in bytes."""
    row_bytes = sum(_field_bytes(column) for column in df.schema)
    return SizedDataFrame(*checkpoint_and_aggregate(df, F.zeroifnull(F.sum(row_bytes))))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to every row in the group. Null keys form a group.

    Equivalent to a window partitioned by ``keys``, without shuffling a whole group to one task.
    """
    return join_null_safe(
        df, materialize_with_size(df.groupBy(*keys).agg(*aggregates)).for_join(), keys
    )
