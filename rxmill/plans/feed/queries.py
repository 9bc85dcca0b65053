"""Feed reports computed directly from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rxmill.plans.feed import reports
from rxmill.sources.tables import PATIENT_FEED


def feed_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the treatments added, removed or changed between consecutive full extracts."""
    return reports.delivery_changes(PATIENT_FEED.read(spark, data_dir))


def feed_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize treatment outcomes by drug and line of therapy for the latest delivery."""
    return reports.outcome_report(PATIENT_FEED.read(spark, data_dir))
