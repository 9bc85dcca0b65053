"""Tests for medical claims: hand-computed query results, persisted layers and upserts."""

import math
from datetime import date

from rxmill.plans.claims import jobs, queries, sql
from rxmill.plans.claims.upsert import merge_claims, open_claims_table
from rxmill.sources import files
from rxmill.sources.tables import RAW_CLAIMS
from rxmill.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.faults import inject_failure_before
from tests.support.tables import make_df, read_records


def test_each_layer_drops_expected_rows(spark, clinic_dir):
    assert queries.claims_stage(spark, clinic_dir).count() == 13
    quality_df = queries.claims_quality_job(spark, clinic_dir)
    assert_same_rows(quality_df, [(15, 10, 4, 3, 0, 4, 100 * 11 / 15)])
    shares_df = queries.claims_status_share(spark, clinic_dir)
    assert_same_rows(
        shares_df, [("PAID", 70.0), ("paid", 10.0), ("REJECTED", 10.0), (None, 10.0)]
    )


def test_revenue_includes_only_latest_paid_claims_for_active_drugs(spark, clinic_dir):
    report_df = queries.claims_drug_kpi(spark, clinic_dir)
    expected = [("Alder", 2, 500, 250.0, 83.33, 1), ("Birch", 2, 100, 100.0, 16.67, 2)]
    assert_same_rows(report_df, expected)
    assert_same_rows(
        queries.claims_revenue_totals(spark, clinic_dir), [(4, 600, 200.0)]
    )
    split_df = queries.claims_oncology_split(spark, clinic_dir)
    assert_same_rows(split_df, [(1, 200), (0, 300), (None, 100)])
    prices_df = queries.claims_avg_price(spark, clinic_dir)
    assert_same_rows(prices_df, [("Alder", 200.0), ("Birch", 25.0)])


def test_ranking_and_trend_reports_are_sorted(spark, clinic_dir):
    patients_df = queries.claims_top_patients(spark, clinic_dir, top=2)
    assert collect_rows(patients_df) == [("ana", 300), ("ben", 300)]
    hospitals_df = queries.claims_top_hospitals(spark, clinic_dir)
    assert collect_rows(hospitals_df) == [("south", 400), ("north", 200)]
    trend_df = queries.claims_monthly_trend(spark, clinic_dir)
    assert collect_rows(trend_df) == [
        (date(2024, 1, 1), 1, 200),
        (date(2024, 3, 1), 3, 400),
    ]


def test_revenue_leakage_assigns_one_cause_per_claim(spark, clinic_dir):
    expected = [
        ("EARNED", 3, 600),
        ("NO_PRICE", 1, None),
        ("NOT_PAID", 2, 81),
        ("INACTIVE_DRUG", 1, 60),
        ("UNKNOWN_DRUG", 1, 7),
        ("MISSPELT_DRUG_CODE", 1, 8),
        ("MISSPELT_STATUS", 1, 9),
    ]
    assert_same_rows(queries.claims_revenue_leakage(spark, clinic_dir), expected)


def test_computes_quantity_factorial_for_every_raw_claim(spark, data_dir):
    def factorial(quantity):
        return str(math.factorial(quantity)) if quantity in range(1001) else None

    claims = read_records(data_dir, RAW_CLAIMS)
    expected = [
        (row["claim_id"], row["quantity"], factorial(row["quantity"])) for row in claims
    ]
    assert_same_rows(queries.claims_quantity_factorial(spark, data_dir), expected)


def test_rerun_after_failure_overwrites_all_layers(
    spark, clinic_dir, awkward_dir, tmp_path
):
    with inject_failure_before(
        Warehouse, "write", lambda _, name, df: name.startswith("gold")
    ):
        jobs.claims_revenue_job(spark, clinic_dir, str(tmp_path))
    jobs.claims_revenue_job(spark, awkward_dir, str(tmp_path), catalog_prefix="claims")
    for table, expected_sql in {
        "ref.drug_master": "FROM drug_master",
        "ref.icd_master": "FROM icd_master",
        "bronze.raw_claims": "FROM raw_claims",
        "silver.staged_claims": sql.STAGED_CLAIMS,
        "silver.latest_claims": sql.LATEST_CLAIMS,
        "silver.enriched_claims": sql.ENRICHED_CLAIMS,
        "silver.paid_claims": sql.PAID_REVENUE,
        "gold.drug_revenue": sql.DRUG_REPORT,
    }.items():
        assert_matches_sql(spark.table(f"claims_{table}"), expected_sql, awkward_dir)


def test_merge_is_order_independent_and_recovers_from_failure(
    any_route, spark, awkward_dir, tmp_path
):
    def merge_batch(file_index):
        batch_path = f"{RAW_CLAIMS.path(awkward_dir)}/{file_index}.parquet"
        return jobs.claims_merge_job(spark, batch_path, str(tmp_path))

    initial_rows = collect_rows(merge_batch(2))
    with inject_failure_before(files, "publish_text"):
        merge_batch(0)
    assert_same_rows(open_claims_table(spark, str(tmp_path)).read(), initial_rows)
    merge_batch(0)
    merge_batch(1)
    assert_matches_sql(merge_batch(2), sql.LATEST_CLAIMS, awkward_dir)


def test_merge_ignores_stale_and_incomplete_versions(spark, tmp_path):
    table = open_claims_table(spark, str(tmp_path))
    current = {"claim_id": "C", "claim_date": date(2024, 5, 1), "quantity": 1}
    stale = current | {"claim_date": date(2023, 1, 1)}
    incomplete = current | {"claim_date": date(2025, 1, 1), "quantity": None}
    merge_claims(table, make_df(spark, RAW_CLAIMS, [current]))
    merge_claims(table, make_df(spark, RAW_CLAIMS, [stale, incomplete]))
    assert_same_rows(table.read(), make_df(spark, RAW_CLAIMS, [current]))
