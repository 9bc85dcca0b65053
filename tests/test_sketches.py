"""Compare sketch estimates with exact results, including inputs far beyond sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rxmill.plans.oncology import jobs, queries, sketches
from rxmill.plans.oncology.sql import FILLS, MAPPED_CLAIMS
from rxmill.sources.tables import PAYER_MDM
from tests.support.compare import collect_rows, run_sql
from tests.support.tables import make_df


def index_rows_by_key(result):
    """Map each row's first two columns, which must form a unique key, to its remaining values."""
    rows = collect_rows(result)
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row[2:] for row in rows}


def get_patients_by_drug_and_month(data_dir):
    groups = run_sql(
        f"SELECT drug_name, month, list(patient_id) FROM ({FILLS}) GROUP BY ALL",
        data_dir,
    )
    return {
        (drug, month): set(patients) for drug, month, patients in collect_rows(groups)
    }


def test_rolling_patient_estimates_are_within_tolerance(spark, data_dir):
    exact = get_patients_by_drug_and_month(data_dir)
    exact_by_month_index = {
        (drug, month.year * 12 + month.month): patient_ids
        for (drug, month), patient_ids in exact.items()
    }
    estimates = index_rows_by_key(jobs.approx_rolling_unique_patients(spark, data_dir))
    assert estimates.keys() == exact.keys()
    for (drug, month), counts in estimates.items():
        for window_months, count in zip((1, 3, 6), counts, strict=True):
            month_indices = (
                month.year * 12 + month.month - offset
                for offset in range(window_months)
            )
            patients = set().union(
                *(
                    exact_by_month_index.get((drug, index), ())
                    for index in month_indices
                )
            )
            assert count == pytest.approx(len(patients), rel=0.05, abs=2)


def test_patient_overlap_matches_exact_counts(spark, data_dir):
    patients_by_drug = defaultdict(set)
    for (drug, _), patient_ids in get_patients_by_drug_and_month(data_dir).items():
        patients_by_drug[drug] |= patient_ids
    assert index_rows_by_key(queries.approx_drug_patient_overlap(spark, data_dir)) == {
        (a, b): (
            len(patients_by_drug[a] | patients_by_drug[b]),
            len(patients_by_drug[a] & patients_by_drug[b]),
        )
        for a, b in combinations(sorted(patients_by_drug), 2)
    }


def test_cost_percentiles_are_within_rank_error(spark, data_dir):
    sorted_costs_sql = f"""
    SELECT drug_name, payer_type, list(cost ORDER BY cost)
    FROM ({MAPPED_CLAIMS}) LEFT JOIN payer_mdm USING (payer_id) WHERE cost IS NOT NULL GROUP BY ALL
    """
    exact = index_rows_by_key(run_sql(sorted_costs_sql, data_dir))
    estimates = index_rows_by_key(
        queries.approx_claim_cost_percentiles(spark, data_dir)
    )
    assert estimates.keys() == exact.keys()
    for group, (claim_count, *percentiles) in estimates.items():
        (costs,) = exact[group]
        assert claim_count == len(costs)
        for quantile, cost in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = range(bisect_left(costs, cost) + 1, bisect_right(costs, cost) + 1)
            assert any(
                abs(rank - quantile * claim_count) <= 0.002 * claim_count + 1
                for rank in ranks
            )


def test_estimates_stay_within_tolerance_beyond_sketch_capacity(spark):
    def make_fills_df(drug, month, start_id, end_id):
        return spark.range(start_id, end_id).select(
            F.col("id").alias("patient_id"),
            F.col("id").alias("payer_id"),
            F.col("id").cast("decimal(18,2)").alias("cost"),
            F.lit(drug).alias("drug_name"),
            F.lit(date(2024, month, 9)).alias("fill_date"),
        )

    drug_b_df = make_fills_df("B", 1, 500_000, 1_000_000)
    fills_df = (
        make_fills_df("A", 1, 0, 400_000)
        .union(make_fills_df("A", 4, 200_000, 600_000))
        .union(drug_b_df)
    )

    rolling = index_rows_by_key(
        sketches.estimate_rolling_patients(
            sketches.build_monthly_patient_sketches(fills_df), (1, 3, 6)
        )
    )
    assert rolling["A", date(2024, 4, 1)] == pytest.approx(
        (400_000, 400_000, 600_000), rel=0.05
    )
    overlap = index_rows_by_key(sketches.estimate_patient_overlap(fills_df))
    assert overlap["A", "B"] == pytest.approx((1_000_000, 100_000), abs=30_000)
    percentiles = index_rows_by_key(
        sketches.estimate_cost_percentiles(
            drug_b_df, make_df(spark, PAYER_MDM, []), (50, 99)
        )
    )
    assert percentiles["B", None] == pytest.approx(
        (500_000, 750_000, 995_000), abs=1_000
    )
