"""Data quality reports on the completeness and coding of delivered pharmacy claims."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions.dates import month_start, calendar_months_between
from rxmill.functions.numbers import ratio
from rxmill.functions.text import normalize_ndc
from rxmill.operators.firsts import ascending_nulls_last, first_per_key
from rxmill.operators.trends import cumulative_sum, time_series_window
from rxmill.plans.oncology.layers import clean_claims, map_drugs


def build_drug_name_lookup(
    drugs: DataFrame, code_alias: str, name_alias: str
) -> DataFrame:
    """Map each NDC in the drug master to its alphabetically first name, using the given aliases."""
    return drugs.groupBy(F.col("ndc_code").alias(code_alias)).agg(
        F.min("drug_name").alias(name_alias)
    )


def find_unmapped_codes(cleaned_claims: DataFrame, drugs: DataFrame) -> DataFrame:
    """Return NDCs missing from the drug master, with claim counts and any match once normalized."""
    return (
        cleaned_claims.groupBy("drug_ndc")
        .agg(F.count("*").alias("claims"))
        .join(drugs, F.col("drug_ndc") == F.col("ndc_code"), "left_anti")
        .withColumn("standard_ndc", normalize_ndc("drug_ndc"))
        .join(
            build_drug_name_lookup(drugs, "standard_ndc", "drug_name"),
            "standard_ndc",
            "left",
        )
        .select("drug_ndc", "claims", "standard_ndc", "drug_name")
    )


def lag_triangle(raw_claims: DataFrame) -> DataFrame:
    """Count claims by fill month and months until first arrival, with cumulative completeness."""
    dated_claims = raw_claims.where(
        F.col("fill_date").isNotNull() & F.col("created_at").isNotNull()
    )
    first_arrivals = first_per_key(
        dated_claims, ["claim_id"], ascending_nulls_last("created_at", "fill_date")
    )
    lag = F.greatest(calendar_months_between("fill_date", "created_at"), F.lit(0))
    month_total = F.sum("claims").over(Window.partitionBy("fill_month"))
    return (
        first_arrivals.groupBy(
            month_start("fill_date").alias("fill_month"), lag.alias("lag_months")
        )
        .agg(F.count("*").alias("claims"))
        .withColumn(
            "cumulative_claims",
            cumulative_sum("claims", time_series_window(["fill_month"], "lag_months")),
        )
        .withColumn("completeness", ratio("cumulative_claims", month_total))
    )


def reversal_impact(raw_claims: DataFrame, drugs: DataFrame) -> DataFrame:
    """Return claim and reversal counts with gross and net cost per drug and month.

    Cleaning drops reversals (rows with a negative quantity) but keeps the claims they cancel.
    This report measures the resulting overstatement in the other reports.
    """
    is_reversal = F.col("is_reversal")
    # Use the absolute quantity so reversals are subject to the same cleaning rules as claims.
    unsigned_claims = raw_claims.withColumn(
        "is_reversal", F.col("quantity") < 0
    ).withColumn("quantity", F.abs(F.col("quantity").cast("long")))
    return (
        map_drugs(clean_claims(unsigned_claims), drugs)
        .groupBy("drug_name", month_start("fill_date").alias("month"))
        .agg(
            F.count_if(~is_reversal).alias("claims"),
            F.count_if(is_reversal).alias("reversals"),
            F.sum(F.when(~is_reversal, F.col("cost"))).alias("gross_cost"),
            F.sum("cost").alias("net_cost"),
        )
        .withColumn("reversal_rate", ratio("reversals", "claims"))
    )
