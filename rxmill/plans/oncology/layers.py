"""Transformations from landed pharmacy claims to the fact tables.

Reports start from one of two views of the data. *Claims* keep every clean row, including unmapped
and undated ones, so that volumes reconcile. *Fills* are the claims with a fill date and a mapped
drug, as required for longitudinal patient analysis.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.operators.firsts import ascending_nulls_last, flag_first
from rxmill.operators.quality import find_duplicate_keys

NEW = "New"
REFILL = "Refill"

# A therapy is one patient's use of one drug.
THERAPY_KEY = ["patient_id", "drug_name"]

_FACT_COLUMNS = [
    "claim_id",
    "patient_id",
    "provider_id",
    "payer_id",
    "drug_name",
    "brand_name",
    "fill_date",
    "quantity",
    "days_supply",
    "cost",
]


def clean_claims(raw_claims: DataFrame) -> DataFrame:
    """Keep claims with a non-null patient, provider and NDC and a positive quantity."""
    return raw_claims.where(
        F.col("patient_id").isNotNull()
        & F.col("provider_id").isNotNull()
        & F.col("drug_ndc").isNotNull()
        & (F.col("quantity") > 0)
    )


def repeated_claims(claims: DataFrame) -> DataFrame:
    """Return duplicate claim IDs with their row counts. Duplicates are reported, not removed."""
    return find_duplicate_keys(claims, ["claim_id"], "duplicate_count")


def map_drugs(claims: DataFrame, drugs: DataFrame) -> DataFrame:
    """Left join drug and brand names on NDC, giving one row per match or nulls if unmapped."""
    ndc_lookup = drugs.select(
        F.col("ndc_code").alias("drug_ndc"), "drug_name", "brand_name"
    )
    return claims.join(ndc_lookup, "drug_ndc", "left").select(
        *claims.columns, "drug_name", "brand_name"
    )


def build_fills(claims: DataFrame, drugs: DataFrame) -> DataFrame:
    """Return one row per dated claim and distinct drug name mapped to its NDC."""
    ndc_lookup = (
        drugs.select(F.col("ndc_code").alias("drug_ndc"), "drug_name")
        .dropna()
        .distinct()
    )
    return claims.where(F.col("fill_date").isNotNull()).join(ndc_lookup, "drug_ndc")


def build_claims_fact(claims: DataFrame) -> DataFrame:
    """Build the claims fact, marking each therapy's first claim as new and the rest as refills."""
    tie_breakers = [
        name for name in _FACT_COLUMNS if name not in (*THERAPY_KEY, "fill_date")
    ]
    sort_order = ascending_nulls_last("fill_date", *tie_breakers)
    flagged = flag_first(
        claims.select(_FACT_COLUMNS), THERAPY_KEY, sort_order, "is_first"
    )
    claim_type = F.when(F.col("is_first"), NEW).otherwise(REFILL)
    return flagged.select(*_FACT_COLUMNS, claim_type.alias("claim_type"))


def build_patient_fact(claims: DataFrame) -> DataFrame:
    """Aggregate each patient's first and last fill date, claim count and quantity across drugs."""
    return claims.groupBy("patient_id").agg(
        F.min("fill_date").alias("first_claim_date"),
        F.max("fill_date").alias("last_claim_date"),
        F.count("*").alias("total_claims"),
        F.sum("quantity").alias("total_quantity"),
    )


def with_payer_type(claims: DataFrame, payers: DataFrame) -> DataFrame:
    """Add ``payer_type``, which is null for an unknown payer."""
    return claims.join(payers.select("payer_id", "payer_type"), "payer_id", "left")


def with_geography(claims: DataFrame, geography: DataFrame) -> DataFrame:
    """Add the provider's ``state`` and ``region``, which are null for an unknown provider."""
    return claims.join(geography, "provider_id", "left")
