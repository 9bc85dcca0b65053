"""Business tables and reports built from the sales fact data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions.dates import month_start
from rxmill.functions.numbers import growth_rate, ratio
from rxmill.functions.text import normalize_text
from rxmill.operators.joins import materialize_with_size
from rxmill.operators.quality import find_incomplete_rows, union_all
from rxmill.operators.skew import spread_by
from rxmill.operators.trends import (
    period_growth,
    time_series_window,
    share_of_group_total,
)
from rxmill.plans.sales.layers import TERRITORY_KEY, is_target


def _drug_type(target_drugs: Sequence[str]) -> Column:
    """Classify a drug as ``TARGET`` or ``COMPETITOR``, or null if ``drug_name`` is null."""
    has_drug_name = F.col("drug_name").isNotNull()
    return (
        F.when(is_target(target_drugs), "TARGET")
        .when(has_drug_name, "COMPETITOR")
        .alias("drug_type")
    )


def master_lists(
    drugs: DataFrame, regions: DataFrame, providers: DataFrame
) -> DataFrame:
    """Union the three master tables as ``master`` and ``member``; only drugs have a type."""
    null_drug_type = F.lit(None).cast("string")
    return union_all(
        master_df.toDF("master", "member", "drug_type")
        for master_df in (
            drugs.select(F.lit("drug"), "drug_name", "drug_type"),
            regions.select(F.lit("region"), "region", null_drug_type),
            providers.select(F.lit("provider"), "npi", null_drug_type),
        )
    )


def business_view(
    rolling_df: DataFrame, providers: DataFrame, target_drugs: Sequence[str]
) -> DataFrame:
    """Add the drug type to each monthly row and join it to every ranked provider in its territory.

    The join fans out the monthly rows, so never sum this table; use `portfolio` or `monthly_kpis`.

    Providers are repartitioned evenly before the fan-out. Only rows with a null drug or region have
    no matching provider. Unioning those rows separately allows an inner join, so the monthly side
    can be broadcast.
    """
    monthly = materialize_with_size(
        rolling_df.drop("ytd_running").select("*", _drug_type(target_drugs))
    )
    ranks = providers.select(*TERRITORY_KEY, "rank_trx", "rank_sales")
    joined_df = spread_by(ranks, *TERRITORY_KEY, "rank_sales").join(
        monthly.for_join(), TERRITORY_KEY
    )
    return find_incomplete_rows(monthly.rows, TERRITORY_KEY).unionByName(
        joined_df, allowMissingColumns=True
    )


def portfolio(monthly_df: DataFrame, target_drugs: Sequence[str]) -> DataFrame:
    """Return each drug's type and all-time totals."""
    totals = (
        F.sum(name).cast(monthly_df.schema[name].dataType).alias(name)
        for name in ("total_sales", "total_trx", "total_nrx", "total_cbnrx")
    )
    return monthly_df.groupBy("drug_name").agg(_drug_type(target_drugs), *totals)


def monthly_kpis(rolling_df: DataFrame, running_ytd: bool = False) -> DataFrame:
    """Compute volume, trends, growth, and regional market share and rank per month and territory.

    ``ytd_sales`` is the full calendar year's total, or a running total if ``running_ytd`` is set.
    """
    market_window = Window.partitionBy("region", "month").orderBy(
        F.desc_nulls_last("total_sales")
    )
    growth_df = rolling_df.withColumn(
        "mom_growth",
        period_growth("total_sales", time_series_window(TERRITORY_KEY, "month")),
    )
    return growth_df.select(
        "month",
        *TERRITORY_KEY,
        *(F.col(f"total_{name}").alias(name) for name in ("trx", "nrx", "cbnrx")),
        "total_sales",
        "r3m",
        "r6m",
        F.col("ytd_running" if running_ytd else "ytd").alias("ytd_sales"),
        share_of_group_total("total_sales", "region", "month").alias("market_share"),
        F.rank().over(market_window).alias("rank"),
        "mom_growth",
    )


def price_volume_bridge(sales_df: DataFrame) -> DataFrame:
    """Decompose each drug's year-over-year sales change into volume and price effects.

    The volume effect is the change in prescriptions valued at the prior calendar year's average
    price. The price effect is the remainder.
    """
    prior_year_window = (
        Window.partitionBy("drug_name").orderBy("year").rangeBetween(-1, -1)
    )
    prior_trx, prior_sales = (
        F.max(name).over(prior_year_window) for name in ("trx", "sales")
    )
    return (
        sales_df.dropna(subset=["drug_name", "txn_date"])
        .groupBy("drug_name", F.year("txn_date").alias("year"))
        .agg(F.sum("trx").alias("trx"), F.sum("sales_value").alias("sales"))
        .withColumns(
            {
                "sales_change": (F.col("sales") - prior_sales).cast("double"),
                "volume_effect": growth_rate("trx", prior_trx) * prior_sales,
            }
        )
        .withColumn("price_effect", F.col("sales_change") - F.col("volume_effect"))
    )


def claims_reconciliation(sales_df: DataFrame, fills_df: DataFrame) -> DataFrame:
    """Reconcile prescriptions sold with claims per drug and month to find gaps in either source."""
    monthly_sales = (
        sales_df.dropna(subset=["drug_name", "txn_date"])
        .groupBy("drug_name", month_start("txn_date").alias("month"))
        .agg(F.sum("trx").alias("total_trx"), F.count("*").alias("sales"))
    )
    monthly_claims = fills_df.groupBy(
        normalize_text("drug_name").alias("drug_name"),
        month_start("fill_date").alias("month"),
    ).agg(F.count_distinct("claim_id").alias("claims"))
    found_in = (
        F.when(F.col("sales").isNull(), "CLAIMS_ONLY")
        .when(F.col("claims").isNull(), "SALES_ONLY")
        .otherwise("BOTH")
    )
    claim_count = F.zeroifnull("claims")
    return monthly_claims.join(monthly_sales, ["drug_name", "month"], "full").select(
        "drug_name",
        "month",
        claim_count.alias("claims"),
        "total_trx",
        found_in.alias("found_in"),
        ratio(claim_count, "total_trx").alias("claims_per_trx"),
    )


def inventory(partitioned_df: DataFrame) -> DataFrame:
    """Summarize the row count, date range and sales of each drug in each ``month`` partition."""
    return partitioned_df.groupBy("month", "drug_name").agg(
        F.count("*").alias("row_count"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.sum("sales_value").alias("total_sales"),
    )
