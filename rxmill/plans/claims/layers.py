"""Transformations from raw submissions to paid claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.operators.firsts import ascending_nulls_last, first_per_key
from rxmill.operators.joins import join_null_safe, materialize_with_size
from rxmill.sources.tables import RAW_CLAIMS

PAID = "PAID"
REJECTED = "REJECTED"

# Break ties between submissions of the same claim on the same date.
TIE_BREAKERS = RAW_CLAIMS.columns_except("claim_id", "claim_date")


def stage_claims(raw_df: DataFrame) -> DataFrame:
    """Return submissions with a non-null claim date and quantity."""
    return raw_df.where(F.col("claim_date").isNotNull() & F.col("quantity").isNotNull())


def latest_versions(staged: DataFrame) -> DataFrame:
    """Deduplicate to the latest submission per claim. Null claim IDs are treated as one claim."""
    return first_per_key(
        staged,
        ["claim_id"],
        [F.desc("claim_date"), *ascending_nulls_last(*TIE_BREAKERS)],
    )


def join_master_data(
    claims_df: DataFrame, master_df: DataFrame, join_key: str
) -> DataFrame:
    """Left-join master data on an exact ``join_key`` match; unmatched claims get nulls."""
    master_cols = [column for column in master_df.columns if column != join_key]
    return claims_df.join(master_df, join_key, "left").select(
        *claims_df.columns, *master_cols
    )


def enrich_claims(
    claims_df: DataFrame, drugs_df: DataFrame, diagnoses_df: DataFrame
) -> DataFrame:
    """Enrich claims with drug and diagnosis master data."""
    return join_master_data(
        join_master_data(claims_df, drugs_df, "drug_code"), diagnoses_df, "icd_code"
    )


def paid_claims(enriched_df: DataFrame) -> DataFrame:
    """Filter to paid claims for active drugs and add ``revenue``.

    The input must contain only latest versions: a claim that was paid and later rejected must not
    count towards revenue.
    """
    is_paid_and_active = (F.col("payment_status") == PAID) & (F.col("active_flag") == 1)
    return enriched_df.where(is_paid_and_active).withColumn(
        "revenue", F.col("quantity") * F.col("price")
    )


def with_revenue_totals(paid_df: DataFrame) -> DataFrame:
    """Add the overall ``total_revenue`` and per-drug ``drug_revenue`` to each paid claim."""
    drug_totals = materialize_with_size(
        paid_df.groupBy("drug_name").agg(F.sum("revenue").alias("drug_revenue"))
    )
    total_revenue = drug_totals.rows.agg(F.sum("drug_revenue")).scalar()
    return join_null_safe(paid_df, drug_totals.for_join(), ["drug_name"]).select(
        *paid_df.columns, total_revenue.alias("total_revenue"), "drug_revenue"
    )
