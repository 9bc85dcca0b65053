"""Utilities for partition sizing and data skew mitigation."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.session import setting

# Session config: groups with at most this many rows are never treated as hot.
HOT_GROUP_ROWS_CONF = "spark.rxmill.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 20_000

# Session config: approximate maximum rows per task when partitions are sized from the input.
TASK_ROWS_CONF = "spark.rxmill.taskRows"
DEFAULT_TASK_ROWS = 500_000

_NUM_BUCKETS = 16_384
_HOT_BUCKET_LOAD_FACTOR = 1.5

# A group skews its task if it exceeds this fraction of the average row count per task.
_TASK_SKEW_FRACTION = 0.5

Transform = Callable[[DataFrame], DataFrame]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(rows: DataFrame, row_count: int | None = None) -> int:
    """Return the shuffle partition count, increased if needed to meet the rows-per-task target.

    Triggers a count unless ``row_count`` is provided.
    """
    rows_per_task = int(
        rows.sparkSession.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS))
    )
    row_count = rows.count() if row_count is None else row_count
    return max(get_shuffle_partitions(rows), -(-row_count // rows_per_task))


def estimate_partitions_and_skew(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[int, Column]:
    """Return the estimated partition count for a shuffle on ``keys`` and a hot-key predicate.

    Both come from one count per hash bucket. As in `transform_by_group_size`, the result is small
    regardless of key cardinality, and regular keys that share a hot key's bucket are also flagged.
    """
    min_threshold = int(
        rows.sparkSession.conf.get(HOT_GROUP_ROWS_CONF, str(DEFAULT_HOT_GROUP_ROWS))
    )
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    num_partitions = estimate_partitions(rows, total_rows)
    skew_threshold = max(
        min_threshold,
        _TASK_SKEW_FRACTION * total_rows / num_partitions,
        _HOT_BUCKET_LOAD_FACTOR * total_rows / _NUM_BUCKETS,
    )
    return num_partitions, bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )


@contextmanager
def tasks_sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily raise scan and shuffle parallelism to `estimate_partitions`, if needed."""
    spark = rows.sparkSession
    num_partitions = estimate_partitions(rows)
    with ExitStack() as stack:
        if num_partitions > get_shuffle_partitions(rows):
            for key in (
                "spark.sql.shuffle.partitions",
                "spark.sql.files.minPartitionNum",
            ):
                stack.enter_context(setting(spark, key, str(num_partitions)))
        yield


def spread_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` with an explicit partition count to prevent coalescing.

    Spark sizes tasks by compressed input bytes. This underestimates the work for duplicate rows,
    which compress very well, and for small rows that are expensive to process downstream.
    """
    return rows.repartition(get_shuffle_partitions(rows), *columns)


def range_partition_evenly(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition rows by ``order_by`` into partitions of roughly equal size.

    The input partition ID breaks ties, so even duplicate rows can be split across partitions.
    """
    tagged_df = rows.withColumn("_origin", F.spark_partition_id())
    return tagged_df.repartitionByRange(
        get_shuffle_partitions(rows), *order_by, "_origin"
    ).drop("_origin")


def transform_by_group_size(
    rows: DataFrame, keys: Sequence[str], default_fn: Transform, skew_fn: Transform
) -> DataFrame:
    """Apply ``default_fn`` to regular keys and the equivalent but costlier ``skew_fn`` to hot keys.

    One pass over the key columns counts rows per hash bucket, keeping the shuffle and its result
    small regardless of key cardinality. A bucket well above the average contains a hot key. Regular
    keys in that bucket also go through ``skew_fn``, which affects only performance.
    """
    min_threshold = int(
        rows.sparkSession.conf.get(HOT_GROUP_ROWS_CONF, str(DEFAULT_HOT_GROUP_ROWS))
    )
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))
    bucket_sizes_df = rows.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("size")
    )
    large_bucket = F.when(F.col("size") > min_threshold, F.struct("bucket", "size"))
    total_rows, candidates = bucket_sizes_df.agg(
        F.sum("size"), F.collect_list(large_bucket)
    ).first()
    hot_buckets = [
        bucket_id
        for bucket_id, size in candidates
        if size > _HOT_BUCKET_LOAD_FACTOR * total_rows / _NUM_BUCKETS
    ]
    if not hot_buckets:
        return default_fn(rows)
    is_hot = bucket.isin(hot_buckets)
    return default_fn(rows.where(~is_hot)).unionByName(skew_fn(rows.where(is_hot)))
