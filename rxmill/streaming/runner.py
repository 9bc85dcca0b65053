"""Run streaming queries and write their results idempotently, so batches are safe to replay."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.sources import files
from rxmill.sources.scratch import checkpoint, scratch_scope
from rxmill.sources.tables import Table
from rxmill.sources.versioned import VersionedTable

# Readers have this many micro-batches to finish before a running stream deletes their version.
RETAINED_VERSIONS = 10

# The layout of existing tables depends on the bucket count, so it must not change.
_NUM_KEY_BUCKETS = 16

# Default to the RocksDB state store because state that never expires outgrows the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults for any config keys that are unset.

    A streaming query copies the session config on start, so they are only needed until then.
    """
    missing_conf = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)


def read_stream(spark: SparkSession, table: Table, inbox_dir: str) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files in a directory and its subdirectories."""
    return files.stream_reader(spark, table.schema).parquet(inbox_dir)


def open_stream_table(
    spark: SparkSession,
    output_dir: str,
    table: Table,
    partition_by: Column | None = None,
) -> VersionedTable:
    """Open a stream's versioned output table at ``<output_dir>/<table.name>``."""
    path = f"{output_dir}/{table.name}"
    return VersionedTable(
        spark, path, table, partition_by, kept_versions=RETAINED_VERSIONS
    )


def open_bucketed_table(
    spark: SparkSession, output_dir: str, table: Table
) -> VersionedTable:
    """Open an output table hash-bucketed by key, so each batch reads only the buckets it touches.

    Use this instead of `open_stream_table` when the number of keys grows without bound.
    """
    path = f"{output_dir}/{table.name}"
    bucket = F.pmod(F.xxhash64(*table.key), _NUM_KEY_BUCKETS)
    return VersionedTable(
        spark, path, table, bucket, keys_stay_put=True, kept_versions=RETAINED_VERSIONS
    )


def run_stream(
    df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> None:
    """Run the stream, passing each micro-batch's new or updated rows and its ID to ``write_batch``.

    After a restart, the last batch may be replayed with the same rows and batch ID.
    Any scratch data created by ``write_batch`` is deleted when the batch finishes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _use_state_store_defaults(df.sparkSession):
        query = writer.start(checkpointLocation=f"{output_dir}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    table: VersionedTable, agg_df: DataFrame, output_dir: str, interval: str | None
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate after each batch, and return the table."""
    run_stream(
        agg_df,
        output_dir,
        lambda batch_df, _: table.upsert(checkpoint(batch_df)),
        interval,
    )
    return table.read()
