"""Type 2 slowly changing dimension (SCD) for providers, derived from the feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.functions.dates import is_between_dates, date_literal
from rxmill.operators.firsts import ascending_nulls_last, first_per_key
from rxmill.plans.feed.deliveries import blank_as_null, collect_delivery_dates
from rxmill.sources.scratch import checkpoint
from rxmill.sources.tables import Table
from rxmill.sources.versioned import VersionedTable

PROFILE_COLUMNS = ("hcp_name", "specialty", "affiliation_hospital", "location")

PROVIDER_HISTORY = Table(
    "provider_history",
    {
        "hcp_id": "string",
        "valid_from": "date",
        "valid_to": "date",
        **dict.fromkeys(PROFILE_COLUMNS, "string"),
    },
    key=("hcp_id", "valid_from"),
)


def open_history(spark: SparkSession, path: str) -> VersionedTable:
    """Open the history table, partitioned by ``valid_to`` so closed rows are never rewritten."""
    return VersionedTable(spark, path, PROVIDER_HISTORY, partition_by=F.col("valid_to"))


def get_provider_profiles(delivery: DataFrame) -> DataFrame:
    """Return the most frequent profile for each provider in a delivery."""
    provider_records = blank_as_null(delivery).where(F.col("hcp_id").isNotNull())
    profile_counts = provider_records.groupBy("hcp_id", *PROFILE_COLUMNS).count()
    return first_per_key(
        profile_counts,
        ["hcp_id"],
        [F.desc("count"), *ascending_nulls_last(*PROFILE_COLUMNS)],
    ).drop("count")


def merge_delivery(
    history: VersionedTable, delivery: DataFrame, delivered_on: date
) -> None:
    """Insert a current row for each new or changed provider and close the previous version.

    Providers missing from the delivery keep their current row. A delivery that is not newer than
    the last merged one is skipped, so an interrupted job is safe to rerun.
    """
    watermark = history.last_batch
    if watermark is not None and delivered_on <= date.fromisoformat(watermark):
        return
    profile = F.struct(*PROFILE_COLUMNS)
    current_rows = history.read().where(F.col("valid_to").isNull())
    changes = checkpoint(
        get_provider_profiles(delivery)
        .select("hcp_id", profile.alias("new"))
        .join(
            current_rows.select("hcp_id", "valid_from", profile.alias("old")),
            "hcp_id",
            "left",
        )
        .where(~F.col("new").eqNullSafe(F.col("old")))
    )
    effective_date = date_literal(delivered_on)
    null_valid_to = F.lit(None).cast("date").alias("valid_to")
    new_rows = changes.select(
        "hcp_id", effective_date.alias("valid_from"), null_valid_to, "new.*"
    )
    superseded_rows = changes.where(F.col("old").isNotNull()).select(
        "hcp_id", "valid_from", null_valid_to, "old.*"
    )
    updates = new_rows.unionByName(
        superseded_rows.withColumn("valid_to", effective_date)
    )
    history.upsert(updates, displaced=superseded_rows, batch=delivered_on.isoformat())


def merge_feed(history: VersionedTable, feed: DataFrame) -> None:
    """Merge all deliveries in the feed into the provider history, oldest first."""
    for delivered_on in collect_delivery_dates(feed):
        delivery = feed.where(
            is_between_dates("delivered_on", delivered_on, delivered_on)
        )
        merge_delivery(history, delivery, delivered_on)
