"""Full refresh of the warehouse treatment table per delivery, with an audit log of all attempts."""

from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.functions.dates import date_literal
from rxmill.operators.records import parse_records
from rxmill.plans.feed import deliveries
from rxmill.sources import catalog
from rxmill.sources.csv_files import CsvFolder, UnreadableFolderError
from rxmill.sources.landing import LoadLog, counts_per_file, file_table
from rxmill.sources.scratch import scratch_scope, stage
from rxmill.sources.tables import TREATMENTS
from rxmill.sources.versioned import VersionedTable

LOADED = "LOADED"
FAILED = "FAILED"

_LOG_COLUMNS = {
    "delivered_on": "date",
    "file_name": "string",
    "row_count": "bigint",
    "bad_rows": "bigint",
    "status": "string",
    "error": "string",
    "published_to": "string",
}


class DeliveryLoadError(Exception):
    """One or more deliveries failed to load. Failed deliveries leave the target unchanged."""


_LOAD_FAILURES = (
    DeliveryLoadError,
    UnreadableFolderError,
    PySparkException,
    Py4JJavaError,
    OSError,
)


@dataclass(frozen=True)
class DeliveryResult:
    """Result of loading a delivery; ``error`` is None on success."""

    delivered_on: date
    error: str | None = None


def publish(treatments: DataFrame, table: str, jdbc_url: str | None = None) -> None:
    """Overwrite a catalog table (created if missing), or a JDBC table if ``jdbc_url`` is set."""
    if jdbc_url:
        catalog.refresh_jdbc_table(treatments, jdbc_url, table)
    else:
        catalog.create_table(treatments.sparkSession, table, TREATMENTS)
        catalog.refresh_table(treatments, table)


def _read_typed_records(folder: CsvFolder, file_names: list[str]) -> DataFrame:
    """Parse the files into typed records and stage them so later steps do not reread the CSVs."""
    records = parse_records(
        deliveries.blank_as_null(folder.read(file_names)), TREATMENTS
    )
    return stage(records.select("typed.*", "file_name", "is_bad"))


def _validate_records(records: DataFrame) -> None:
    bad_records = records.where("is_bad")
    if not bad_records.isEmpty():
        agg_exprs = F.count("*"), F.count_distinct("file_name"), F.min("file_name")
        bad_count, file_count, first_file = bad_records.agg(*agg_exprs).first()
        raise DeliveryLoadError(
            f"{bad_count} unreadable record(s) in {file_count} file(s), first in {first_file}"
        )


def _strip_stack_trace(exc: Exception) -> str:
    return str(exc).partition("\n\tat ")[0]


class FeedRefresh:
    """Loads deliveries from a source folder into the ``target`` table via a landing folder.

    Args:
        table: Optional table to also publish each load to. A publish failure fails the load.
        jdbc_url: JDBC URL of the database containing ``table``. Omit to use the Spark catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        landing_dir: str,
        target_dir: str,
        log_dir: str,
        table: str | None = None,
        jdbc_url: str | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.landing_dir = landing_dir
        self.target = VersionedTable(spark, target_dir, TREATMENTS)
        self.log = LoadLog(spark, log_dir, _LOG_COLUMNS)
        self._table, self._jdbc_url = table, jdbc_url

    def load(self, delivered_on: date) -> None:
        """Land one delivery and validate every record before overwriting the target.

        Writes one log entry per file on success or failure. A delivery with no files gets a single
        entry with a null file name. Counts are null only if the files could not be read at all.

        Raises:
            DeliveryLoadError: If the delivery has no files, contains a bad record, or cannot be
                read or written.
        """
        source = deliveries.delivery_folder(self.spark, self.source_dir, delivered_on)
        landing = deliveries.delivery_folder(self.spark, self.landing_dir, delivered_on)
        file_names, records = [], None
        with scratch_scope(self.spark):
            try:
                if not (file_names := source.names()):
                    raise DeliveryLoadError("it has no files")
                try:
                    deliveries.land_files(
                        source, landing, dict(zip(file_names, file_names, strict=True))
                    )
                except _LOAD_FAILURES:
                    records = _read_typed_records(source, file_names)
                    raise
                records = _read_typed_records(landing, file_names)
                _validate_records(records)
                self._store(records.select(*TREATMENTS.columns))
            except _LOAD_FAILURES as exc:
                error = _strip_stack_trace(exc)
                self._log_attempt(
                    delivered_on, file_names, records, status=FAILED, error=error
                )
                raise DeliveryLoadError(
                    f"the delivery of {delivered_on} failed: {error}"
                ) from exc
            self._log_attempt(
                delivered_on,
                file_names,
                records,
                status=LOADED,
                published_to=self._table,
            )

    def load_new(self) -> list[DeliveryResult]:
        """Attempt to load every delivery newer than the last loaded one, oldest first.

        A failure does not block later deliveries, since each is a full extract. A failed delivery
        is retried on each run, in case it has been fixed, until a newer one has loaded.
        """
        successful_loads = self.log.read().where(F.col("status") == LOADED)
        watermark = successful_loads.agg(F.max("delivered_on")).first()[0]
        results = []
        for delivered_on in deliveries.list_deliveries(self.spark, self.source_dir):
            if watermark is not None and delivered_on <= watermark:
                continue
            try:
                self.load(delivered_on)
            except DeliveryLoadError as exc:
                results.append(DeliveryResult(delivered_on, str(exc)))
            else:
                results.append(DeliveryResult(delivered_on))
        return results

    def _store(self, treatments: DataFrame) -> None:
        if self._table:
            publish(treatments, self._table, self._jdbc_url)
        self.target.replace(treatments)

    def _log_attempt(
        self,
        delivered_on: date,
        file_names: list[str],
        records: DataFrame | None,
        **log_fields: str | None,
    ) -> None:
        entries = file_table(self.spark, file_names or [None])
        if records is not None:
            count_conditions = {"row_count": F.lit(True), "bad_rows": F.col("is_bad")}
            entries = counts_per_file(entries, records, count_conditions)
        literal_columns = {name: F.lit(value) for name, value in log_fields.items()}
        self.log.append(
            entries.withColumns(
                literal_columns | {"delivered_on": date_literal(delivered_on)}
            )
        )
