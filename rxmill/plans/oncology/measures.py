"""Measure definitions shared across oncology reports to keep them consistent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.functions.dates import month_start
from rxmill.functions.numbers import percent, ratio
from rxmill.operators.trends import moving_mean, time_series_window
from rxmill.plans.oncology.layers import THERAPY_KEY

# A therapy is persistent if its first and last fill are at least this many days apart.
PERSISTENCE_DAYS = 90

# Payer types reported in the payer mix. Values must match the payer master.
PAYER_TYPES = ("Commercial", "Medicare", "Medicaid")


def is_persistent(span_days: Column) -> Column:
    """Return whether a therapy lasting ``span_days`` is persistent; false if the span is null."""
    return F.coalesce(span_days >= PERSISTENCE_DAYS, F.lit(False))


def compute_adherence(claims: DataFrame) -> DataFrame:
    """Compute the simple adherence ratio ``pdc`` and ``persistent_flag`` for each therapy.

    The ratio is total days supply divided by the days from first to last fill. It ignores gaps and
    overlaps and can exceed 1. See `rxmill.plans.oncology.supply.compute_days_covered` for the
    strict proportion of days covered (PDC).
    """
    span_days = F.datediff(F.max("fill_date"), F.min("fill_date"))
    return claims.groupBy(THERAPY_KEY).agg(
        ratio(F.sum("days_supply"), span_days).alias("pdc"),
        is_persistent(span_days).cast("int").alias("persistent_flag"),
    )


def rolling_claims(claims: DataFrame) -> DataFrame:
    """Count claims per drug and month, with rolling averages over 3 and 6 observed months."""
    monthly_counts = claims.groupBy(
        "drug_name", month_start("fill_date").alias("month_start")
    ).count()
    window = time_series_window(["drug_name"], "month_start")
    return monthly_counts.select(
        "drug_name",
        "month_start",
        F.col("count").alias("claims_r3m"),
        moving_mean("count", window, 3).alias("rolling_r3m_avg"),
        F.col("count").alias("claims_r6m"),
        moving_mean("count", window, 6).alias("rolling_r6m_avg"),
    )


def claim_counts_by_payer() -> list[Column]:
    """Return aggregates that count claims per payer type, as input to `payer_mix`."""
    return [
        F.count_if(F.col("payer_type") == payer_type).alias(
            f"{payer_type.lower()}_claims"
        )
        for payer_type in PAYER_TYPES
    ]


def payer_mix() -> list[Column]:
    """Return aggregates that express `claim_counts_by_payer` as percentages of total ``claims``."""
    return [
        percent(F.sum(f"{payer_type}_claims"), F.sum("claims")).alias(
            f"payer_{payer_type}_pct"
        )
        for payer_type in map(str.lower, PAYER_TYPES)
    ]
