"""Medical claims reports computed directly from the source tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxmill.operators.factorials import with_factorial
from rxmill.operators.firsts import top_k_groups
from rxmill.plans.claims import layers, reports
from rxmill.plans.claims.rejection import score_rejection_risk
from rxmill.sources.scratch import checkpoint, stage
from rxmill.sources.tables import DRUG_MASTER, ICD_MASTER, RAW_CLAIMS


def _load_paid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    drugs_df = DRUG_MASTER.read(spark, data_dir)
    return layers.paid_claims(
        layers.join_master_data(claims_dedup(spark, data_dir), drugs_df, "drug_code")
    )


def claims_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions with a non-null claim date and quantity."""
    return layers.stage_claims(RAW_CLAIMS.read(spark, data_dir))


def claims_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each claim, regardless of status."""
    return layers.latest_versions(claims_stage(spark, data_dir))


def claims_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the latest claims with drug and diagnosis data, keeping unmatched claims."""
    drugs_df = DRUG_MASTER.read(spark, data_dir)
    diagnoses_df = ICD_MASTER.read(spark, data_dir)
    return layers.enrich_claims(claims_dedup(spark, data_dir), drugs_df, diagnoses_df)


def claims_paid_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid claims with claim-level, drug-level and overall revenue."""
    return layers.with_revenue_totals(
        stage(layers.paid_claims(claims_enrich(spark, data_dir)))
    )


def claims_drug_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid claim count, revenue, share and rank per drug, without persisting any layer."""
    return reports.drug_report(_load_paid_claims(spark, data_dir))


def claims_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid claim count, total revenue and mean revenue per claim."""
    return reports.revenue_totals(_load_paid_claims(spark, data_dir))


def claims_oncology_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid revenue for oncology, non-oncology and unknown diagnoses."""
    return reports.oncology_split(layers.paid_claims(claims_enrich(spark, data_dir)))


def claims_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of latest claims in each payment status."""
    return reports.status_share(claims_dedup(spark, data_dir))


def claims_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean unit price per drug across paid claims."""
    return reports.average_price(_load_paid_claims(spark, data_dir))


def claims_top_hospitals(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the top hospitals by paid revenue."""
    return top_k_groups(
        _load_paid_claims(spark, data_dir), "hospital_id", "revenue", "revenue", top
    )


def claims_top_patients(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top patients by total spend on paid claims."""
    return top_k_groups(
        _load_paid_claims(spark, data_dir), "patient_id", "revenue", "total_spend", top
    )


def claims_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid claim count and revenue per month."""
    return reports.monthly_trend(_load_paid_claims(spark, data_dir))


def claims_resubmission_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rejected claims are paid on resubmission and the mean days to payment."""
    return reports.resubmission_outcomes(RAW_CLAIMS.read(spark, data_dir))


def claims_revenue_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim count and billed amount by cause of revenue leakage."""
    return reports.revenue_leakage(
        claims_dedup(spark, data_dir), DRUG_MASTER.read(spark, data_dir)
    )


def claims_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest claims whose drug or diagnosis name is missing from the master data."""
    return reports.find_unmatched_claims(claims_enrich(spark, data_dir))


def claims_qc_unpaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest claims that are rejected, pending or otherwise unpaid, for follow-up."""
    return reports.find_unpaid_claims(claims_enrich(spark, data_dir))


def claims_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile layers in one row: row counts, orphans, unpaid claims, duplicates and data loss."""
    required_cols = [
        "drug_name",
        "disease_name",
        "payment_status",
        "active_flag",
        "quantity",
        "price",
    ]
    enriched_df = checkpoint(claims_enrich(spark, data_dir).select(required_cols))
    raw_df = RAW_CLAIMS.read(spark, data_dir)
    return reports.reconcile_row_counts(
        raw_df, enriched_df, layers.paid_claims(enriched_df)
    )


def claims_quantity_factorial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's quantity and its exact factorial."""
    return with_factorial(
        RAW_CLAIMS.read(spark, data_dir).select("claim_id", "quantity"), "quantity"
    )


def claims_rejection_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Score rejection risk for claims first filed on or after ``cutoff``; train on earlier ones."""
    drugs_df = DRUG_MASTER.read(spark, data_dir)
    diagnoses_df = ICD_MASTER.read(spark, data_dir)
    return score_rejection_risk(
        RAW_CLAIMS.read(spark, data_dir), drugs_df, diagnoses_df, cutoff
    )
