"""Streaming ingestion of feed files into an append-only history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.operators.records import parse_records
from rxmill.plans.feed.deliveries import (
    blank_as_null,
    extract_delivery_date,
    feed_folder,
)
from rxmill.sources import files
from rxmill.sources.csv_files import CORRUPT_RECORD_COLUMN
from rxmill.sources.scratch import checkpoint
from rxmill.sources.tables import PATIENT_FEED, TREATMENTS
from rxmill.streaming.runner import run_stream

_SCHEMAS = {
    "history": f"{TREATMENTS.schema}, file_name string, delivered_on date",
    "quarantine": f"{PATIENT_FEED.schema}, {CORRUPT_RECORD_COLUMN} string",
}


class FeedArchive:
    """A typed history table for valid records and a raw quarantine table for malformed ones.

    Each batch has its own partition in both tables, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        for table in _SCHEMAS:
            files.make_folder(spark, f"{path}/{table}")

    def _read(self, table: str) -> DataFrame:
        return files.read_parquet(
            self.spark, _SCHEMAS[table], f"{self.path}/{table}"
        ).drop("batch")

    def history(self) -> DataFrame:
        """Return all valid records with their source file and delivery date."""
        return self._read("history")

    def quarantine(self) -> DataFrame:
        """Return all malformed records as raw strings, with their source file and delivery date."""
        return self._read("quarantine")

    def append(self, records: DataFrame, batch_id: int) -> None:
        """Write a batch, quarantining malformed records while loading the rest of each file."""
        malformed_record = F.when(
            F.col("is_bad"), F.struct(*PATIENT_FEED.columns, CORRUPT_RECORD_COLUMN)
        )
        parsed_df = checkpoint(
            parse_records(blank_as_null(records), TREATMENTS).select(
                "typed.*", "file_name", "delivered_on", malformed_record.alias("bad")
            )
        )
        for table, df in (
            ("history", parsed_df.where(F.col("bad").isNull()).drop("bad")),
            ("quarantine", parsed_df.where(F.col("bad").isNotNull()).select("bad.*")),
        ):
            df.write.parquet(f"{self.path}/{table}/batch={batch_id}", mode="overwrite")


def stream_feed_files(
    spark: SparkSession, landing_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Append each new feed file's valid records to the history and quarantine the rest."""
    archive = FeedArchive(spark, output_dir)
    records = feed_folder(spark, landing_dir).stream()
    dated_df = records.withColumn(
        "delivered_on", extract_delivery_date("file_path")
    ).drop("file_path")
    run_stream(dated_df, output_dir, archive.append, every)
    return archive.history()
