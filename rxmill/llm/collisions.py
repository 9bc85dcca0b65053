"""Find hash collisions in a large dataset of mostly unique hashes, using a single shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxmill.operators.skew import get_shuffle_partitions


def range_partition_and_sort(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition and sort rows. Later columns let a hot key in the first span partitions."""
    return df.repartitionByRange(
        get_shuffle_partitions(df), *sort_cols
    ).sortWithinPartitions(*sort_cols)


def collision_candidate_mask(keys: np.ndarray) -> np.ndarray:
    """Flag keys in a sorted batch that equal an adjacent key, plus the first and last keys."""
    may_match = np.concatenate(([True], keys[1:] == keys[:-1], [True]))
    return may_match[:-1] | may_match[1:]


def find_collision_candidates(df: DataFrame, key: str, *tie_breakers: str) -> DataFrame:
    """Return every row with a duplicate ``key``, plus at most two false positives per batch."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(collision_candidate_mask(batch[key].to_numpy()))

    return range_partition_and_sort(df, key, *tie_breakers).mapInArrow(
        filter_candidates, df.schema
    )
