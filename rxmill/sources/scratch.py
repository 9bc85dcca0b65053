"""Intermediate results in the cluster's shared checkpoint folder.

Results survive executor loss, so losing an executor never forces a full recomputation. Each is
deleted when it is released, when its `scratch_scope` exits, or at the latest on application exit.
This module only deletes files that it created.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from math import inf
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from rxmill import jvm
from rxmill.session import setting
from rxmill.sources import files

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def _remove_at_exit(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = jvm.resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)


def _new_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent.rstrip('/')}/rxmill-{uuid4().hex}"
    files.make_folder(spark, folder)
    _remove_at_exit(spark, folder)
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``. Where that is unset, the SQL warehouse is the shared place."""
    sc = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or _new_folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def _track_folder(rows: DataFrame, folder: str) -> DataFrame:
    _folder_by_df[rows] = folder
    _scoped_folders.get([]).append(folder)
    return rows


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that all executors can access. It is deleted on application exit."""
    return f"{_new_folder(spark, _get_scratch_root(spark))}/{name}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Best for narrow or aggregated data."""
    _get_scratch_root(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    folder = jvm.get_checkpoint_dir(checkpointed_df)
    _remove_at_exit(rows.sparkSession, folder)
    return _track_folder(checkpointed_df, folder)


def checkpoint_and_aggregate(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint a DataFrame and return it with the value of one aggregate expression."""
    checkpointed_df = checkpoint(rows)
    return checkpointed_df, checkpointed_df.agg(agg_expr).collect()[0][0]


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as a Parquet table and clean up its shuffle files.

    This has more startup overhead than `checkpoint`, but downstream steps get column and
    partition pruning, and Spark plans their joins from the table's actual size.
    """
    spark = rows.sparkSession
    folder = _new_folder(spark, _get_scratch_root(spark))
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(f"{folder}/stage", partitionBy=list(partition_by) or None)
    return _track_folder(
        files.read_parquet(spark, rows.schema, f"{folder}/stage"), folder
    )


def iter_partitions(staged_df: DataFrame, column: str) -> Iterator[DataFrame]:
    """Yield the partitions of a DataFrame staged by one integer column: null first, then ascending.

    Partition discovery scans no data. Each partition is a separate DataFrame without the partition
    column, so Spark plans its joins from that partition's size rather than the whole table's.
    """
    spark = staged_df.sparkSession
    folder = f"{_folder_by_df[staged_df]}/stage"
    schema = staged_df.drop(column).schema
    values = [
        entry.name.removeprefix(f"{column}=")
        for entry in files.list_folder(spark, folder)
    ]
    for value in sorted(
        values, key=lambda x: -inf if x == _HIVE_DEFAULT_PARTITION else int(x)
    ):
        yield files.read_parquet(spark, schema, f"{folder}/{column}={value}")


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `checkpoint` or `stage` results, which must not be read again."""
    for df in dfs:
        if folder := _folder_by_df.pop(df, None):
            files.remove_own_folder(df.sparkSession, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, release everything that this thread checkpointed or staged inside the block."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            files.remove_own_folder(spark, folder)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the output of ``compute`` and release its intermediate results."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(stage, compute())
