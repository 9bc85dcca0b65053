"""The six data quality checks for cleaned sales."""

from pyspark.sql import DataFrame

from rxmill.operators import outliers, quality
from rxmill.plans.sales.layers import TOTALS
from rxmill.sources.tables import RAW_SALES

# Fields required to attribute and value a sale.
KEY_FIELDS = ("patient_id", "drug_name", "sales_value", "region", "txn_date")

OUTLIER_DEVIATIONS = 3.0
MIN_REGION_ROWS = 10


def nulls(clean: DataFrame) -> DataFrame:
    """Return the key fields that contain nulls, with each field's share of all nulls."""
    return quality.profile_nulls(clean, KEY_FIELDS)


def duplicates(clean: DataFrame) -> DataFrame:
    """Return duplicate (patient, date, drug) keys."""
    return quality.find_duplicate_keys(clean, RAW_SALES.key, "dup_count")


def negatives(clean: DataFrame) -> DataFrame:
    """Return rows with a negative measure, which usually indicates a product return."""
    return quality.find_negative_rows(clean, list(TOTALS.values()))


def unusual_values(
    clean: DataFrame, deviations: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return rows whose sales value is an outlier relative to the drug's mean."""
    return outliers.find_outliers(clean, ["drug_name"], "sales_value", deviations)


def missing_npi(clean: DataFrame) -> DataFrame:
    """Return rows with a null NPI. Empty strings are not treated as missing."""
    return quality.find_incomplete_rows(clean, ["npi"])


def region_coverage(clean: DataFrame, min_rows: int = MIN_REGION_ROWS) -> DataFrame:
    """Return regions with low row counts, which suggest a bad region name or a faulty feed."""
    return quality.find_small_groups(clean, ["region"], min_rows)


CHECKS = {
    "nulls": nulls,
    "duplicates": duplicates,
    "negatives": negatives,
    "outliers": unusual_values,
    "missing_npi": missing_npi,
    "region_coverage": region_coverage,
}
