"""Approximate aggregations using bounded-size sketches, for metrics costly to compute exactly.

Sketches are built map-side, so individual claims and patient IDs are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.functions.dates import month_start
from rxmill.operators.joins import materialize_with_size
from rxmill.operators.skew import spread_by
from rxmill.plans.oncology.layers import with_payer_type

# Sketch sizes and their expected errors.
_HLL_BITS = 14  # standard error of 0.8% of the count
_THETA_BITS = 15  # standard error of 0.55% of the union
_KLL_SIZE = 4096  # rank error below 0.07% of the rows


def build_monthly_patient_sketches(fills: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of patient IDs per drug and month, each at most 16 KB."""
    return fills.groupBy("drug_name", month_start("fill_date").alias("month")).agg(
        F.hll_sketch_agg("patient_id", _HLL_BITS).alias("patients")
    )


def estimate_rolling_patients(
    monthly_sketches: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Merge sketches to estimate distinct patients over rolling windows of calendar months."""
    month_offset = F.col("age")
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(month_offset < months, F.col("patients")))
        ).alias(f"patients_{months}m")
        for months in windows
    )
    return (
        monthly_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1)))
        )
        .groupBy("drug_name", F.add_months("month", month_offset).alias("month"))
        .agg(F.bool_or(month_offset == 0).alias("has_fills"), *estimates)
        .where("has_fills")
        .drop("has_fills")
    )


def estimate_cost_percentiles(
    claims: DataFrame, payers: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Estimate cost percentiles per drug and payer type. Each result is an observed cost.

    The KLL sketch stores integer cents to avoid floating-point rounding errors.
    """
    priced_claims = with_payer_type(claims.where(F.col("cost").isNotNull()), payers)
    cost_sketches = priced_claims.groupBy("drug_name", "payer_type").agg(
        F.count("*").alias("claims"),
        F.kll_sketch_agg_bigint((F.col("cost") * 100).cast("long"), _KLL_SIZE).alias(
            "cents"
        ),
    )
    percentile_cents = {
        p: F.kll_sketch_get_quantile_bigint("cents", F.lit(p / 100)) for p in percents
    }
    percentile_cols = {
        f"cost_p{p}": (amount.cast("decimal(18,0)") / 100).cast("decimal(18,2)")
        for p, amount in percentile_cents.items()
    }
    return cost_sketches.withColumns(percentile_cols).drop("cents")


def estimate_patient_overlap(fills: DataFrame) -> DataFrame:
    """Estimate patient union and intersection counts for each drug pair using theta sketches.

    The first aggregation leaves one row per drug, so the cost of the remaining steps depends only
    on the size of the drug master.
    """
    patient_sketch = F.theta_sketch_agg("patient_id", _THETA_BITS).alias("patients")
    drug_sketches = materialize_with_size(
        fills.groupBy("drug_name").agg(patient_sketch)
    )
    pairs = (
        drug_sketches.rows.agg(F.collect_list("drug_name").alias("names"))
        .withColumn("drug_a", F.explode("names"))
        .withColumn(
            "drug_b", F.explode(F.filter("names", lambda name: name > F.col("drug_a")))
        )
        .drop("names")
    )
    pairs = (
        spread_by(pairs, "drug_a", "drug_b")
        .join(drug_sketches.for_join().toDF("drug_a", "patients_a"), "drug_a")
        .join(drug_sketches.for_join().toDF("drug_b", "patients_b"), "drug_b")
    )
    size_a = F.theta_sketch_estimate("patients_a")
    size_b = F.theta_sketch_estimate("patients_b")
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("patients_a", "patients_b")
    )
    return pairs.withColumn(
        "shared_patients", F.least(intersection_size, size_a, size_b)
    ).select(
        "drug_a",
        "drug_b",
        (size_a + size_b - F.col("shared_patients")).alias("either_patients"),
        "shared_patients",
    )
