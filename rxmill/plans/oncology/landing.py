"""Exactly-once ingestion of pharmacy claim files into the landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.operators.constraints import exceeds_max_length
from rxmill.operators.records import parse_records
from rxmill.session import setting
from rxmill.sources.csv_files import CORRUPT_RECORD_COLUMN, CsvFolder
from rxmill.sources.landing import LandingZone, LoadLog, counts_per_file, file_table
from rxmill.sources.scratch import scratch_scope, stage
from rxmill.sources.tables import RAW_CLAIMS_RX

_LOG_COLUMNS = {
    "file_name": "string",
    "row_count": "bigint",
    "rejected_rows": "bigint",
    "status": "string",
}

# Concurrent output writers let a task that reads one large file avoid sorting it before writing.
_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILE_WRITERS = 8


def _validate_claims(records: DataFrame) -> DataFrame:
    """Parse claims to the landing schema and set a rejection ``reason`` on invalid rows."""
    is_malformed = F.col("is_bad")
    reason = F.when(is_malformed, "UNREADABLE").when(
        exceeds_max_length(RAW_CLAIMS_RX), "TOO_LONG"
    )
    raw_record = F.coalesce(
        CORRUPT_RECORD_COLUMN, F.to_json(F.struct(*RAW_CLAIMS_RX.columns))
    )
    return parse_records(records, RAW_CLAIMS_RX).select(
        "typed.*",
        reason.alias("reason"),
        F.when(is_malformed, raw_record).alias("raw_record"),
        F.col("file_name").alias("load_name"),
    )


def _build_log_entries(loaded_files: DataFrame, claims: DataFrame) -> DataFrame:
    conditions = {
        "row_count": F.col("reason").isNull(),
        "rejected_rows": F.col("reason").isNotNull(),
    }
    counts = counts_per_file(
        loaded_files, claims.withColumnRenamed("load_name", "file_name"), conditions
    )
    status = F.when(F.col("rejected_rows") > 0, "PARTIAL").otherwise("LOADED")
    return counts.withColumn("status", status)


class ClaimsLanding:
    """The landing table for pharmacy claims, with its quarantine and load log.

    A file counts as loaded once it is in the log, which is written last. If a run fails before
    then, the next run retries the file and replaces any rows already written for it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.zone = LandingZone(spark, f"{path}/claims", RAW_CLAIMS_RX)
        self.log = LoadLog(spark, f"{path}/load_log", _LOG_COLUMNS)

    def load(
        self, inbox_dir: str, has_created_at: bool = True, splittable: bool = False
    ) -> list[str]:
        """Load the CSV files in ``inbox_dir`` that are not yet logged, and return their names.

        Args:
            has_created_at: False if the files omit the trailing ``created_at`` column, which then
                defaults to the load time.
            splittable: True if no field contains a newline, so a file can be split across tasks.
        """
        missing_cols = [] if has_created_at else ["created_at"]
        inbox = CsvFolder(
            self.spark,
            inbox_dir,
            RAW_CLAIMS_RX.columns_except(*missing_cols),
            splittable,
        )
        names = self._not_logged(inbox.names())
        if not names:
            return []
        defaults = {
            name: F.expr(RAW_CLAIMS_RX.defaults[name]).cast("string")
            for name in missing_cols
        }
        claims = _validate_claims(inbox.read(names).withColumns(defaults))
        with scratch_scope(self.spark):
            # Exclude output from interrupted runs so the log counts only rows written by this run.
            stale_pieces = stage(self.zone.outcomes(names).select("piece").distinct())
            with setting(self.spark, _MAX_FILE_WRITERS_SETTING, str(_MAX_FILE_WRITERS)):
                self.zone.store(claims)
            stored = self.zone.outcomes(names).join(stale_pieces, "piece", "left_anti")
            self.log.append(_build_log_entries(file_table(self.spark, names), stored))
        return names

    def _not_logged(self, names: list[str]) -> list[str]:
        """Collect unlogged file names to the driver, since Spark readers need a list of paths."""
        new_files = file_table(self.spark, names).join(
            self.log.read(), "file_name", "left_anti"
        )
        return sorted(row.file_name for row in new_files.collect())
