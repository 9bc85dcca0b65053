"""Sales reports computed directly from the source tables in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxmill.operators.outliers import sigma_clipped_ranges
from rxmill.plans.oncology.layers import clean_claims, build_fills
from rxmill.plans.sales import checks, layers, reports, targeting
from rxmill.plans.sales.checks import MIN_REGION_ROWS, OUTLIER_DEVIATIONS
from rxmill.plans.sales.forecast import forecast_demand
from rxmill.plans.sales.layers import TARGET_DRUGS
from rxmill.sources.tables import DRUG_MDM, RAW_CLAIMS_RX, RAW_SALES


def sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales with text columns trimmed and uppercased."""
    return layers.clean_sales(RAW_SALES.read(spark, data_dir))


def sales_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw sales by day, drug and region, before any cleaning."""
    return layers.daily_totals(RAW_SALES.read(spark, data_dir))


def sales_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the five key fields, with each field's share of all nulls."""
    return checks.nulls(RAW_SALES.read(spark, data_dir))


def sales_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (patient, date, drug) keys after text normalization."""
    return checks.duplicates(sales_clean(spark, data_dir))


def sales_negative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales with a negative measure."""
    return checks.negatives(sales_clean(spark, data_dir))


def sales_outliers(
    spark: SparkSession, data_dir: str, deviations: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return sales whose value is over ``deviations`` standard deviations from the drug's mean."""
    return checks.unusual_values(sales_clean(spark, data_dir), deviations)


def sales_outliers_iterated(
    spark: SparkSession,
    data_dir: str,
    deviations: float = OUTLIER_DEVIATIONS,
    max_passes: int = 10,
) -> DataFrame:
    """Compute each drug's normal range by iterative sigma clipping to avoid outlier masking."""
    sales = sales_clean(spark, data_dir)
    ranges = sigma_clipped_ranges(
        sales, ["drug_name"], "sales_value", deviations, max_passes
    )
    return ranges.withColumnRenamed("passes", "rounds")


def sales_missing_npi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales with a null provider NPI."""
    return checks.missing_npi(sales_clean(spark, data_dir))


def sales_region_coverage(
    spark: SparkSession, data_dir: str, min_rows: int = MIN_REGION_ROWS
) -> DataFrame:
    """Return regions with suspiciously low row counts."""
    return checks.region_coverage(sales_clean(spark, data_dir), min_rows)


def sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prescriptions and sales by month, drug and region."""
    return layers.build_monthly_fact(sales_clean(spark, data_dir))


def sales_provider_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prescription totals per provider, ranked within each region and drug."""
    return layers.build_provider_fact(sales_clean(spark, data_dir))


def sales_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with moving averages, full-year totals and year-to-date totals."""
    return layers.rolling_metrics(sales_monthly(spark, data_dir))


def sales_business_view(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = TARGET_DRUGS
) -> DataFrame:
    """Return monthly metrics with drug type, repeated for each ranked provider in the territory."""
    rolling_metrics = sales_rolling_metrics(spark, data_dir)
    provider_fact = sales_provider_rank(spark, data_dir)
    return reports.business_view(rolling_metrics, provider_fact, targets)


def sales_portfolio(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = TARGET_DRUGS
) -> DataFrame:
    """Return all-time sales and prescriptions per drug, labeled as target or competitor."""
    return reports.portfolio(sales_monthly(spark, data_dir), targets)


def sales_kpi_monthly(
    spark: SparkSession, data_dir: str, running_ytd: bool = False
) -> DataFrame:
    """Compute monthly volume, trend, share, rank and growth KPIs without writing any layer."""
    return reports.monthly_kpis(sales_rolling_metrics(spark, data_dir), running_ytd)


def sales_price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each drug's year-over-year sales change into volume and price effects."""
    return reports.price_volume_bridge(sales_clean(spark, data_dir))


def sales_claims_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile prescriptions sold with pharmacy claims by drug and month."""
    fills = build_fills(
        clean_claims(RAW_CLAIMS_RX.read(spark, data_dir)),
        DRUG_MDM.read(spark, data_dir),
    )
    return reports.claims_reconciliation(sales_clean(spark, data_dir), fills)


def sales_prescriber_deciles(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = TARGET_DRUGS
) -> DataFrame:
    """Assign providers to deciles of roughly equal volume, with their target drug share."""
    return targeting.prescriber_deciles(sales_clean(spark, data_dir), targets)


def sales_prescriber_segments(
    spark: SparkSession, data_dir: str, segments: int = 6
) -> DataFrame:
    """Segment providers by the mix of drugs they prescribe."""
    return targeting.prescriber_segments(sales_clean(spark, data_dir), segments)


def sales_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 10, 1),
    months: int = 3,
) -> DataFrame:
    """Return forecast and actual monthly prescriptions for each drug."""
    return forecast_demand(sales_clean(spark, data_dir), first_month, months)
