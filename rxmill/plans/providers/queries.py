"""Provider reports computed directly from the source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rxmill.plans.oncology.layers import clean_claims
from rxmill.plans.providers import mastering, networks
from rxmill.sources.tables import GEOGRAPHY_MDM, PROVIDER_MDM, RAW_CLAIMS_RX


def onc_provider_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into care networks, linked directly or transitively by shared patients."""
    return networks.find_care_networks(
        clean_claims(RAW_CLAIMS_RX.read(spark, data_dir))
    )


def onc_provider_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score providers by PageRank over patient flows to identify key opinion leaders."""
    return networks.compute_provider_influence(
        clean_claims(RAW_CLAIMS_RX.read(spark, data_dir)), iterations, damping
    )


def provider_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate provider records to a single golden ID using fuzzy name matching."""
    return mastering.build_golden_records(PROVIDER_MDM.read(spark, data_dir))


def provider_master_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report provider mismatches between claims, the provider master and the geography master."""
    tables = (
        table.read(spark, data_dir)
        for table in (RAW_CLAIMS_RX, PROVIDER_MDM, GEOGRAPHY_MDM)
    )
    return mastering.find_master_data_issues(*tables)
