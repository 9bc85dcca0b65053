"""Append-only tables for ingested rows, quarantined rows, and the load audit log."""

from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxmill.sources import files
from rxmill.sources.inline import inline_table
from rxmill.sources.tables import Table

_TABLE_NAMES = ("landed", "quarantine")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LandingZone:
    """A typed landing table and its quarantine, in ``table=landed`` and ``table=quarantine``.

    Both are written in a single pass. Each load has its own partition, so writes are idempotent:
    rerunning a load, e.g. after a failure, overwrites its rows instead of duplicating them.
    """

    def __init__(self, spark: SparkSession, path: str, table: Table):
        self.spark = spark
        self.path = path
        self.table = table
        for table_name in _TABLE_NAMES:
            files.make_folder(spark, f"{path}/table={table_name}")

    def _read(self, table_name: str, extra_columns: str) -> DataFrame:
        schema = f"{self.table.schema}, {extra_columns}"
        return files.read_parquet(self.spark, schema, f"{self.path}/table={table_name}")

    def landed(self) -> DataFrame:
        """Return the accepted rows with their ``load_name``."""
        return self._read("landed", "load_name string")

    def quarantine(self) -> DataFrame:
        """Return the rejected rows with their ``reason`` and, if malformed, ``raw_record``."""
        return self._read(
            "quarantine", "reason string, raw_record string, load_name string"
        )

    def outcomes(self, load_names: Iterable[str]) -> DataFrame:
        """Return each stored row's ``load_name`` and ``reason``, scanning only the given loads.

        ``piece`` is the name of the row's Parquet file, which is unique across writes.
        """
        partition_names = {
            f"load_name={name or _HIVE_DEFAULT_PARTITION}" for name in load_names
        }
        folders = [
            files.literal(f"{self.path}/table={table_name}/{entry.name}")
            for table_name in _TABLE_NAMES
            for entry in files.list_folder(
                self.spark, f"{self.path}/table={table_name}"
            )
            if unquote(entry.name) in partition_names
        ]
        schema = "load_name string, reason string"
        if not folders:
            return inline_table(self.spark, [], f"{schema}, piece string")
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return df.select(
            F.coalesce("load_name", F.lit("")).alias("load_name"),
            "reason",
            F.col("_metadata.file_name").alias("piece"),
        )

    def store(self, df: DataFrame) -> None:
        """Write rows partitioned by ``load_name``, quarantining those with a ``reason``."""
        target_table = F.when(F.col("reason").isNull(), "landed").otherwise(
            "quarantine"
        )
        (
            df.withColumn("table", target_table)
            .write.option("partitionOverwriteMode", "dynamic")
            .partitionBy("table", "load_name")
            .parquet(self.path, mode="overwrite")
        )


def file_table(spark: SparkSession, file_names: Iterable[str | None]) -> DataFrame:
    """Convert a folder listing to a DataFrame with a ``file_name`` column."""
    return inline_table(spark, zip(file_names), "file_name string")


def counts_per_file(
    files_df: DataFrame, df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows matching each condition per listed ``file_name``, with 0 if there are none."""
    flags_df = df.select(
        "file_name", *(cond.alias(name) for name, cond in conditions.items())
    )
    combined_df = flags_df.unionByName(files_df, allowMissingColumns=True)
    return combined_df.groupBy("file_name").agg(
        *(F.count_if(name).alias(name) for name in conditions)
    )


class LoadLog:
    """A single-writer audit log that gives each entry an increasing ``load_id`` and a ``load_time``.

    Args:
        columns: Names and types of the remaining columns. Must include ``file_name``.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        self.spark = spark
        self.path = path
        self._table = Table(
            "log", {"load_id": "bigint", **columns, "load_time": "timestamp_ntz"}
        )
        files.make_folder(spark, path)

    def read(self) -> DataFrame:
        """Return all log entries."""
        return files.read_parquet(self.spark, self._table.schema, self.path)

    def append(self, entries: DataFrame) -> None:
        """Append one entry per loaded file, in a single output file so they appear atomically."""
        last_id = F.zeroifnull(self.read().agg(F.max("load_id")).scalar())
        load_id = last_id + F.row_number().over(Window.orderBy("file_name"))
        audit_columns = {"load_id": load_id, "load_time": F.localtimestamp()}
        log_df = entries.coalesce(1).withColumns(audit_columns)
        self._table.conform(log_df).write.parquet(self.path, "append")
