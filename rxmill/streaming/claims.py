"""Streaming aggregation of paid claims and revenue per drug."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.plans.claims import layers
from rxmill.sources.tables import DRUG_MASTER, RAW_CLAIMS, Table
from rxmill.streaming.ledger import IncrementalAggregator
from rxmill.streaming.runner import (
    open_bucketed_table,
    read_stream,
    run_stream,
    open_stream_table,
)

LATEST_CLAIMS = replace(RAW_CLAIMS, name="latest_claims")

# Totals are keyed by drug code and joined to names at read time, so the drug master can change.
PAID_BY_CODE = Table(
    "paid_by_code",
    {
        "drug_code": "string",
        "claims": "bigint",
        "priced_claims": "bigint",
        "revenue": "decimal(38,0)",
    },
    key=("drug_code",),
)


def _contributions(claims: DataFrame) -> DataFrame:
    """Return each paid claim's contribution to the totals for its drug code."""
    revenue = F.col("quantity").cast("decimal(19,0)") * F.col("price")
    return claims.where(F.col("payment_status") == layers.PAID).select(
        "drug_code",
        F.lit(1).alias("claims"),
        F.col("price").isNotNull().cast("int").alias("priced_claims"),
        F.zeroifnull(revenue).alias("revenue"),
    )


def open_revenue_aggregator(
    spark: SparkSession, output_dir: str
) -> IncrementalAggregator:
    """Open the aggregator that maintains paid claim totals and the underlying claim versions."""
    versions = open_bucketed_table(spark, output_dir, LATEST_CLAIMS)
    totals = open_stream_table(spark, output_dir, PAID_BY_CODE)
    return IncrementalAggregator(
        versions, totals, layers.latest_versions, _contributions
    )


def _aggregate_by_drug(totals: DataFrame, drugs: DataFrame) -> DataFrame:
    """Sum paid claims and revenue per active drug. Revenue is null if no claim has a price."""
    revenue = F.when(F.sum("priced_claims") > 0, F.sum("revenue").cast("long"))
    return (
        layers.join_master_data(totals, drugs, "drug_code")
        .where(F.col("active_flag") == 1)
        .groupBy("drug_name")
        .agg(F.sum("claims").alias("total_claims"), revenue.alias("total_revenue"))
    )


def follow_drug_revenue(
    spark: SparkSession,
    inbox_dir: str,
    data_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update paid claims and revenue per drug as claims and resubmissions arrive."""
    aggregator = open_revenue_aggregator(spark, output_dir)
    submissions = layers.stage_claims(read_stream(spark, RAW_CLAIMS, inbox_dir))
    run_stream(submissions, output_dir, aggregator.post, every)
    return _aggregate_by_drug(
        aggregator.totals.read(), DRUG_MASTER.read(spark, data_dir)
    )
