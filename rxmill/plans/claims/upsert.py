"""Incremental upserts into the table of latest claim versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.plans.claims.layers import latest_versions, stage_claims
from rxmill.sources.tables import RAW_CLAIMS
from rxmill.sources.versioned import VersionedTable


def open_claims_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the latest claims table.

    It is partitioned by quarter, so a batch of recent claims rewrites only recent partitions.
    """
    return VersionedTable(
        spark, path, RAW_CLAIMS, partition_by=F.trunc("claim_date", "quarter")
    )


def merge_claims(table: VersionedTable, batch_df: DataFrame) -> None:
    """Upsert a batch, inserting new claims and updating superseded ones.

    An older version never overwrites a newer one, so batches are safe to replay after a failure.
    """
    table.merge(stage_claims(batch_df), latest_versions)
