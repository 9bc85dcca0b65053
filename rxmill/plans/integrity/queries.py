"""Constraint violation reports for the tables in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rxmill.operators.constraints import count_violations
from rxmill.operators.quality import union_all
from rxmill.sources.tables import (
    DRUG_MDM,
    GEOGRAPHY_MDM,
    PAYER_MDM,
    PROVIDER_MDM,
    RAW_CLAIMS_RX,
    RAW_SALES,
    Table,
)

# The NDC is the join key for mapping claims, so a duplicate code duplicates its claims.
_DRUG_CODES = replace(DRUG_MDM, key=("ndc_code",), required=(), max_lengths={})


def _count_table_violations(
    spark: SparkSession, data_dir: str, *tables: Table
) -> DataFrame:
    return union_all(
        count_violations(table.read(spark, data_dir), table) for table in tables
    )


def landing_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key, not-null and length violations in the landed data, plus duplicate drug codes."""
    return _count_table_violations(
        spark, data_dir, RAW_SALES, RAW_CLAIMS_RX, _DRUG_CODES
    )


def master_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key and length violations in the drug, payer, provider and geography master tables."""
    return _count_table_violations(
        spark, data_dir, DRUG_MDM, PAYER_MDM, PROVIDER_MDM, GEOGRAPHY_MDM
    )
