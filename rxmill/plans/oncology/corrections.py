"""Upserts of late-arriving and corrected pharmacy claims into a table with one row per claim."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.sources.scratch import iter_partitions, release, stage
from rxmill.sources.tables import RAW_CLAIMS_RX
from rxmill.sources.versioned import VersionedTable

CURRENT_CLAIMS = replace(
    RAW_CLAIMS_RX,
    name="current_claims",
    columns={**RAW_CLAIMS_RX.columns, "first_loaded_at": "timestamp_ntz"},
)

_TIE_BREAKERS = RAW_CLAIMS_RX.columns_except("claim_id", "created_at")


def _version_sort_key() -> Column:
    """Pack a row into a struct ordered by latest load, then tie-breakers ascending, nulls last."""
    age = F.make_timestamp_ntz(*map(F.lit, (1970, 1, 1, 0, 0, 0))) - F.col("created_at")
    fields = [age.isNull().alias("no_age"), age.alias("age")]
    for name in _TIE_BREAKERS:
        fields += [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]
    return F.struct(*fields, "created_at")


def current_versions(rows: DataFrame) -> DataFrame:
    """Deduplicate to each claim's last loaded row, keeping its earliest ``first_loaded_at``."""
    claims = rows.groupBy("claim_id").agg(
        F.min(_version_sort_key()).alias("winner"),
        F.min("first_loaded_at").alias("first_loaded_at"),
    )
    return claims.select("claim_id", "winner.*", "first_loaded_at").select(
        *CURRENT_CLAIMS.columns
    )


def open_current_claims(spark: SparkSession, path: str) -> VersionedTable:
    """Open the claims table, partitioned by load quarter to avoid rewriting unchanged quarters."""
    quarter = F.trunc(F.col("created_at").cast("date"), "quarter")
    return VersionedTable(spark, path, CURRENT_CLAIMS, partition_by=quarter)


def merge_corrections(
    table: VersionedTable, batch: DataFrame, is_staged: bool = False
) -> None:
    """Upsert a batch of new and corrected claims. The merge is idempotent."""
    versions = batch.withColumn("first_loaded_at", F.col("created_at"))
    table.merge(versions, current_versions, is_staged)


def merge_by_load_year(table: VersionedTable, raw_claims: DataFrame) -> None:
    """Merge a backlog in batches by load year, starting with rows that have no load timestamp.

    The backlog is read once and partitioned by year, so each batch scans only its own partition.
    """
    staged_claims = stage(
        raw_claims.withColumn("year", F.year("created_at")), partition_by=["year"]
    )
    for batch in iter_partitions(staged_claims, "year"):
        merge_corrections(table, batch, is_staged=True)
    release(staged_claims)
