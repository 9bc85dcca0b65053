"""Feed jobs that write files or tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxmill.plans.feed import deliveries, provider_history, reports
from rxmill.plans.feed.refresh import DeliveryLoadError, FeedRefresh, publish
from rxmill.sources.scratch import scratch_path
from rxmill.sources.tables import PATIENT_FEED, TREATMENTS
from rxmill.sources.versioned import VersionedTable
from rxmill.sources.warehouse import Warehouse


def feed_land_job(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str,
    names: Sequence[str] = (),
    landed_names: Sequence[str] = (),
) -> DataFrame:
    """Copy the named feed files (default: all) to the landing directory and return its contents."""
    landing = deliveries.feed_folder(spark, landing_dir)
    name_mapping = dict(zip(names, landed_names or names, strict=True))
    deliveries.land_files(
        deliveries.feed_folder(spark, source_dir), landing, name_mapping or None
    )
    return deliveries.blank_as_null(landing.read()).select(
        "file_name", *TREATMENTS.columns
    )


def feed_refresh_job(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str,
    target_dir: str,
    log_dir: str,
    table: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Land, validate and load each new feed delivery, and return the target table.

    If ``table`` is set, each load also overwrites it, in the Spark catalog or via ``jdbc_url``.
    Every attempt is logged. If a delivery fails, later deliveries are still processed, and
    `DeliveryLoadError` is then raised with all the failures.
    """
    refresh = FeedRefresh(
        spark, source_dir, landing_dir, target_dir, log_dir, table, jdbc_url
    )
    if errors := [result.error for result in refresh.load_new() if result.error]:
        raise DeliveryLoadError("\n".join(errors))
    return refresh.target.read()


def feed_publish_job(
    spark: SparkSession, target_dir: str, table: str, jdbc_url: str | None = None
) -> DataFrame:
    """Overwrite a catalog table or JDBC warehouse table with the refreshed treatments."""
    target = VersionedTable(spark, target_dir, TREATMENTS)
    if target.version == 0:
        raise FileNotFoundError(f"no delivery has been loaded into {target_dir}")
    publish(target.read(), table, jdbc_url)
    return target.read()


def feed_rejected_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist and return all unparseable feed values so that the sender can correct a delivery."""
    rejected_df = reports.rejected_fields(PATIENT_FEED.read(spark, data_dir))
    return Warehouse(spark, output_dir).write("stg.rejected_feed_fields", rejected_df)


def feed_provider_history(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Merge the deliveries into the provider profile history table and return its contents."""
    history = provider_history.open_history(
        spark, table_dir or scratch_path(spark, "providers")
    )
    provider_history.merge_feed(history, PATIENT_FEED.read(spark, data_dir))
    return history.read()
