"""Revenue reports and reconciliation checks over the claims layers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions.dates import month_start
from rxmill.functions.numbers import percent, ratio, rounded_percent, rounded_ratio
from rxmill.functions.text import normalize_text
from rxmill.operators.quality import find_incomplete_rows
from rxmill.plans.claims.layers import PAID, REJECTED, join_master_data


def _revenue_measures() -> list[Column]:
    return [
        F.count("*").alias("total_claims"),
        F.sum("revenue").alias("total_revenue"),
        ratio(F.sum("revenue"), F.count("revenue")).alias("avg_revenue"),
    ]


def revenue_totals(paid_df: DataFrame) -> DataFrame:
    """Return one row with the paid claim count, total revenue and mean revenue."""
    return paid_df.agg(*_revenue_measures())


def drug_report(paid_df: DataFrame) -> DataFrame:
    """Return the claim count, revenue, percentage of total revenue and rank per drug."""
    global_window = Window.partitionBy()  # At most one row per name in the drug master.
    revenue_pct = rounded_percent(
        "total_revenue", F.sum("total_revenue").over(global_window), 2
    )
    return (
        paid_df.groupBy("drug_name")
        .agg(*_revenue_measures())
        .withColumn("contribution_pct", revenue_pct.cast("double"))
        .withColumn(
            "rank",
            F.rank().over(global_window.orderBy(F.desc_nulls_last("total_revenue"))),
        )
    )


def oncology_split(paid_df: DataFrame) -> DataFrame:
    """Sum revenue by ``oncology_flag``; claims with an unknown diagnosis form the null group."""
    return paid_df.groupBy("oncology_flag").agg(F.sum("revenue").alias("total_revenue"))


def average_price(paid_df: DataFrame) -> DataFrame:
    """Return the mean unit price per drug, not weighted by quantity, rounded to two decimals."""
    avg_price = rounded_ratio(
        F.sum(F.col("price").cast("decimal(19,0)")), F.count("price"), 2
    )
    return paid_df.groupBy("drug_name").agg(avg_price.cast("double").alias("avg_price"))


def monthly_trend(paid_df: DataFrame) -> DataFrame:
    """Return the paid claim count and revenue per month, in chronological order."""
    return (
        paid_df.groupBy(month_start("claim_date").alias("month"))
        .agg(F.count("*").alias("claims"), F.sum("revenue").alias("revenue"))
        .orderBy("month")
    )


def status_share(latest_df: DataFrame) -> DataFrame:
    """Return the percentage of claims per payment status, without normalizing status values."""
    counts_df = latest_df.groupBy("payment_status").count()
    total_claims = counts_df.agg(F.sum("count")).scalar()
    return counts_df.select(
        "payment_status", percent("count", total_claims).alias("pct")
    )


def resubmission_outcomes(raw_df: DataFrame) -> DataFrame:
    """Return claim counts, recovery rate and mean days to payment by month of first rejection."""
    status = F.col("payment_status")
    claim_date = F.col("claim_date")
    # collect_set is bounded by the number of calendar days, however often a claim is resubmitted.
    claims_df = (
        raw_df.where(
            F.col("claim_id").isNotNull()
            & claim_date.isNotNull()
            & status.isin(PAID, REJECTED)
        )
        .groupBy("claim_id")
        .agg(
            F.min(F.when(status == REJECTED, claim_date)).alias("rejected_on"),
            F.collect_set(F.when(status == PAID, claim_date)).alias("paid_on"),
        )
    )
    recovered_on = F.array_min(
        F.filter("paid_on", lambda paid_on: paid_on > F.col("rejected_on"))
    )
    return (
        claims_df.where(F.col("rejected_on").isNotNull())
        .withColumn("wait", F.datediff(recovered_on, "rejected_on"))
        .groupBy(month_start("rejected_on").alias("month"))
        .agg(
            F.count("*").alias("rejected_claims"),
            F.count("wait").alias("recovered_claims"),
            ratio(F.count("wait"), F.count("*")).alias("recovery_rate"),
            F.avg("wait").alias("avg_days_to_payment"),
        )
    )


def revenue_leakage(claims_df: DataFrame, drugs_df: DataFrame) -> DataFrame:
    """Return the count and billed amount of latest claims by their first matching ``outcome``.

    ``MISSPELT_*`` outcomes mark recoverable claims that fail only on case or whitespace padding.
    """
    status = F.col("payment_status")
    drug_code = F.col("drug_code")
    active_drugs_df = drugs_df.where(F.col("active_flag") == 1)
    normalized_codes_df = active_drugs_df.select(
        normalize_text(drug_code).alias("spelling")
    ).distinct()
    billed_amount = F.col("quantity") * F.col("price")
    outcome = (
        F.when(~normalize_text(status).eqNullSafe(PAID), "NOT_PAID")
        .when(F.col("is_listed") & ~F.col("active_flag").eqNullSafe(1), "INACTIVE_DRUG")
        .when(F.col("spelling").isNull(), "UNKNOWN_DRUG")
        .when(F.col("is_listed").isNull(), "MISSPELT_DRUG_CODE")
        .when(status != PAID, "MISSPELT_STATUS")
        .when(billed_amount.isNull(), "NO_PRICE")
        .otherwise("EARNED")
    )
    return (
        join_master_data(
            claims_df, drugs_df.withColumn("is_listed", F.lit(True)), "drug_code"
        )
        .join(
            normalized_codes_df, normalize_text(drug_code) == F.col("spelling"), "left"
        )
        .groupBy(outcome.alias("outcome"))
        .agg(F.count("*").alias("claims"), F.sum(billed_amount).alias("billed"))
    )


def find_unmatched_claims(enriched_df: DataFrame) -> DataFrame:
    """Return claims whose drug or diagnosis name is missing from the master data."""
    return find_incomplete_rows(enriched_df, ["drug_name", "disease_name"])


def find_unpaid_claims(claims_df: DataFrame) -> DataFrame:
    """Return claims with a non-null status other than paid. The paid layer must contain none."""
    return claims_df.where(F.col("payment_status") != PAID)


def reconcile_row_counts(
    raw_df: DataFrame, enriched_df: DataFrame, paid_df: DataFrame
) -> DataFrame:
    """Return a one-row reconciliation of row counts across the layers.

    ``duplicate_count`` is the raw row count minus the distinct claim ID count, so it includes rows
    with a null ID. ``data_loss_pct`` is the percentage of raw rows missing from the paid layer.
    """

    def count_rows(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    raw_counts_df = raw_df.agg(
        F.count("*").alias("bronze"), F.count_distinct("claim_id").alias("ids")
    )
    return raw_counts_df.select(
        "bronze",
        count_rows(enriched_df).alias("fact"),
        count_rows(paid_df).alias("paid"),
        count_rows(find_unmatched_claims(enriched_df)).alias("orphans"),
        count_rows(find_unpaid_claims(paid_df)).alias("unpaid"),
        (F.col("bronze") - F.col("ids")).alias("duplicate_count"),
    ).withColumn("data_loss_pct", percent(F.col("bronze") - F.col("paid"), "bronze"))
