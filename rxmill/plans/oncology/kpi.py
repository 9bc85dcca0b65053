"""Monthly and weekly brand KPI reports, built from mapped claims or the claims fact table.

Both reports pre-aggregate claims to one row per patient and report group, which bounds the rows
per patient by the number of groups. Full-history metrics are then window functions over those few
rows, and the distinct patient count is a plain row count.

Aggregating before repartitioning by patient costs a second shuffle. A patient rarely fills a drug
twice in a week, so the weekly report only does this for hot patient keys that would cause skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions.dates import epoch_day, month_start, us_week_of_year
from rxmill.functions.numbers import growth_rate, ratio
from rxmill.operators.joins import join_null_safe
from rxmill.operators.skew import estimate_partitions_and_skew, estimate_partitions
from rxmill.operators.trends import time_series_window, prior_year_value
from rxmill.plans.oncology import measures
from rxmill.plans.oncology.layers import (
    NEW,
    THERAPY_KEY,
    with_geography,
    with_payer_type,
)
from rxmill.plans.oncology.switching import Market

_MAX_DAY_SENTINEL = 2**31


def _claim_sort_key(claims: DataFrame, *tie_breakers: str) -> Column:
    """Return a sort key that puts a therapy's first claim first, using ``claim_type`` if present."""
    if "claim_type" in claims.columns:
        return F.col("claim_type") != NEW
    fill_day = F.coalesce(epoch_day("fill_date"), F.lit(_MAX_DAY_SENTINEL))
    return F.struct(fill_day, *tie_breakers) if tie_breakers else fill_day


def _patient_aggregates(sort_key: Column) -> dict[str, Column]:
    """Return the aggregate expressions for each patient and report group, keyed by column name.

    Args:
        sort_key: See `_claim_sort_key`. Ties are allowed within a group, but not across groups.
    """
    return {
        "claims": F.count("*"),
        "supply": F.sum("days_supply"),
        "first_claim": F.min(sort_key),
        "first_fill": F.min("fill_date"),
        "last_fill": F.max("fill_date"),
    }


def _aggregate_then_repartition(
    claims: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    num_partitions: int,
    *extra_aggs: Column
) -> DataFrame:
    """Compute `_patient_aggregates` per patient and report group, then repartition by patient."""
    aggs = [expr.alias(name) for name, expr in _patient_aggregates(sort_key).items()]
    aggregated = claims.groupBy("patient_id", *group_cols).agg(*aggs, *extra_aggs)
    return aggregated.repartition(num_partitions, "patient_id")


def _repartition_then_aggregate(
    claims: DataFrame,
    period_cols: Mapping[str, Column],
    sort_key: Column,
    num_partitions: int,
) -> DataFrame:
    """Compute `_patient_aggregates` per therapy and period in one shuffle. Not for hot keys.

    Args:
        period_cols: Period expressions by name, computed after the shuffle to reduce its size.
    """
    partitioned = claims.repartition(num_partitions, "patient_id").withColumns(
        period_cols
    )
    # A window reuses the sort that the therapy history needs anyway; groupBy would add hash tables.
    ordered_window = Window.partitionBy(*THERAPY_KEY, *period_cols).orderBy("fill_date")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggs = [
        expr.over(full_window).alias(name)
        for name, expr in _patient_aggregates(sort_key).items()
    ]
    ranked = partitioned.select(
        *THERAPY_KEY,
        *period_cols,
        *aggs,
        F.row_number().over(ordered_window).alias("nth"),
    )
    return ranked.where(F.col("nth") == 1).drop("nth")


def _with_therapy_history(df: DataFrame, market: Market) -> DataFrame:
    """Add switch, start, adherence and persistence columns to aggregates partitioned by patient."""
    # All windows share one sort. Larger inputs add partitions rather than lengthening each sort.
    df = df.sortWithinPartitions(*THERAPY_KEY)
    patient_window = Window.partitionBy("patient_id")
    therapy_window = Window.partitionBy(*THERAPY_KEY)
    first_competitor_date = F.min(
        F.when(market.is_competitor, F.col("first_fill"))
    ).over(patient_window)
    span_days = F.datediff(
        F.max("last_fill").over(therapy_window),
        F.min("first_fill").over(therapy_window),
    )
    return df.withColumn(
        "switched", F.col("last_fill") > first_competitor_date
    ).withColumns(
        {
            "starts_here": F.col("first_claim")
            == F.min("first_claim").over(therapy_window),
            "pdc": ratio(F.sum("supply").over(therapy_window), span_days),
            "persistent": measures.is_persistent(span_days),
        }
    )


def _shared_measures(market: Market) -> list[Column]:
    """Return the aggregates that both reports compute over the output of `_with_therapy_history`.

    Adherence and persistence are null for unmapped claims, which mix different drugs.
    """
    claim_count = F.sum("claims")
    start_count = F.count_if("starts_here")
    patient_count = F.count("*")
    is_mapped = F.col("drug_name").isNotNull()
    claims_with_pdc = F.sum(F.when(F.col("pdc").isNotNull(), F.col("claims")))
    mean_pdc = ratio(F.sum(F.col("pdc") * F.col("claims")), claims_with_pdc)
    return [
        claim_count.alias("total_claims"),
        patient_count.alias("unique_patients"),
        start_count.alias("new_patient_starts"),
        ratio(claim_count - start_count, claim_count).alias("refill_rate"),
        F.when(is_mapped, mean_pdc).alias("adherence_pdc"),
        F.when(is_mapped, ratio(F.count_if("persistent"), patient_count)).alias(
            "persistence_rate"
        ),
        F.when(market.is_target, ratio(F.count_if("switched"), patient_count)).alias(
            "switch_rate"
        ),
    ]


def weekly_report(claims: DataFrame, market: Market) -> DataFrame:
    """Compute volume, starts, refills, adherence, persistence and switching per US week and drug."""
    week_cols = {"year": F.year("fill_date"), "week": us_week_of_year("fill_date")}
    group_cols = [*week_cols, "drug_name"]
    sort_key = _claim_sort_key(claims)
    num_partitions, is_hot_key = estimate_partitions_and_skew(claims, ["patient_id"])
    non_skewed = _repartition_then_aggregate(
        claims.where(~is_hot_key), week_cols, sort_key, num_partitions
    )
    skewed = _aggregate_then_repartition(
        claims.where(is_hot_key).withColumns(week_cols),
        group_cols,
        sort_key,
        num_partitions,
    )
    patient_metrics = _with_therapy_history(non_skewed, market).unionByName(
        _with_therapy_history(skewed, market)
    )
    return patient_metrics.groupBy(group_cols).agg(*_shared_measures(market))


def _mean_monthly_claims(months: int) -> Column:
    """Average a drug's monthly claims across all states over its last N ``observed`` months."""
    window = Window.partitionBy("drug_name").orderBy("observed")
    # Spark recomputes a sliding frame for every row, but evaluates a cumulative sum incrementally.
    running_total, total_before_window = (
        F.sum("total_claims").over(
            window.rangeBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (0, -months)
    )
    mean = ratio(
        running_total - F.zeroifnull(total_before_window),
        F.least("observed", F.lit(months)),
    )
    return F.when(
        F.col("drug_name").isNotNull() & F.col("month_start").isNotNull(), mean
    )


def monthly_report(
    claims: DataFrame,
    payers: DataFrame,
    geography: DataFrame,
    providers: DataFrame,
    market: Market,
    calendar_yoy: bool = False,
) -> DataFrame:
    """Compute shared measures, payer mix, trends and adoption per month, drug and provider state.

    Args:
        calendar_yoy: If True, ``yoy_patient_growth`` compares with the same month a year earlier.
            By default it compares with the previous observed month, despite its conventional name.
    """
    group_cols = ["month_start", "drug_name", "state"]
    claims_with_month = claims.withColumn("month_start", month_start("fill_date"))
    sort_key = _claim_sort_key(claims, "claim_id", "provider_id")
    patient_totals = _aggregate_then_repartition(
        with_payer_type(with_geography(claims_with_month, geography), payers),
        group_cols,
        sort_key,
        estimate_partitions(claims),
        *measures.claim_counts_by_payer(),
    )
    patient_metrics = _with_therapy_history(patient_totals, market)
    monthly_metrics = patient_metrics.groupBy(group_cols).agg(
        *_shared_measures(market), *measures.payer_mix()
    )
    # Deduplicate before the join to limit skew: each provider has one row per month and drug.
    prescribers = claims_with_month.select(
        "month_start", "drug_name", "provider_id"
    ).distinct()
    prescriber_counts = (
        with_geography(prescribers, geography).groupBy(group_cols).count()
    )
    total_providers = providers.agg(F.count("*")).scalar()
    if calendar_yoy:
        prior_patients = prior_year_value(
            "unique_patients", ["drug_name", "state"], "month_start"
        )
    else:
        window = time_series_window(["drug_name", "state"], "month_start")
        prior_patients = F.lag("unique_patients").over(window)
    return (
        join_null_safe(monthly_metrics, prescriber_counts, group_cols)
        .withColumn(
            "observed",
            F.dense_rank().over(time_series_window(["drug_name"], "month_start")),
        )
        .select(
            F.year("month_start").alias("year"),
            F.month("month_start").alias("month"),
            "drug_name",
            "state",
            "total_claims",
            "unique_patients",
            "new_patient_starts",
            "refill_rate",
            "adherence_pdc",
            "persistence_rate",
            (1 - F.col("persistence_rate")).alias("discontinuation_rate"),
            ratio("total_claims", "unique_patients").alias("avg_claims_per_patient"),
            "payer_commercial_pct",
            "payer_medicare_pct",
            "payer_medicaid_pct",
            F.col("total_claims").alias("state_total_claims"),
            _mean_monthly_claims(3).alias("r3m_claims_avg"),
            _mean_monthly_claims(6).alias("r6m_claims_avg"),
            growth_rate("unique_patients", prior_patients).alias("yoy_patient_growth"),
            ratio("count", total_providers).alias("provider_adoption_rate"),
            "switch_rate",
        )
    )
