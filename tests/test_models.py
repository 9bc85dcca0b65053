"""Tests for the models: holdout accuracy, scoring coverage and temporal data leakage."""

import math
from datetime import date
from decimal import Decimal
from statistics import fmean, median

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from rxmill.operators.learning import RiskModel
from rxmill.plans.claims.queries import claims_rejection_model
from rxmill.plans.claims.rejection import score_rejection_risk
from rxmill.plans.oncology import layers
from rxmill.plans.oncology import queries as oncology
from rxmill.plans.oncology.discontinuation import therapy_starts
from rxmill.plans.oncology.expected_cost import predict_expected_costs
from rxmill.plans.oncology.sql import CLEAN_CLAIMS, FILLS
from rxmill.plans.sales import queries as sales
from rxmill.plans.sales.forecast import forecast_demand
from rxmill.plans.sales.sql import CLEAN_SALES
from rxmill.plans.sales.targeting import prescriber_segments
from rxmill.sources import tables
from tests.support.brute_force import area_under_roc
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.support.tables import make_df

JULY = date(2024, 7, 1)
OCTOBER = date(2024, 10, 1)

PRESCRIBED_SALES_SQL = (
    f"FROM ({CLEAN_SALES}) WHERE trx > 0 AND drug_name IS NOT NULL AND npi <> ''"
)

# Maps each model to the SQL for the rows it must score and a range check for its last column.
SCORED_ROWS = {
    claims_rejection_model: (
        """
        SELECT claim_id, (payment_status = 'REJECTED')::INT AS rejected
        FROM (
            SELECT DISTINCT ON (claim_id) claim_date, * EXCLUDE (claim_date) FROM raw_claims
            WHERE claim_id IS NOT NULL AND payment_status IN ('PAID', 'REJECTED') ORDER BY ALL
        )
        WHERE claim_date >= '2024-07-01'
        """,
        lambda probability: 0 <= probability <= 1,
    ),
    oncology.onc_discontinuation_model: (
        f"""
        SELECT patient_id, drug_name, min(fill_date) AS start_date,
               (max(fill_date) - start_date < 90)::INT AS stopped_early
        FROM ({FILLS}) GROUP BY 1, 2 HAVING start_date BETWEEN '2024-01-01' AND '2024-06-30'
        """,
        lambda probability: 0 <= probability <= 1,
    ),
    oncology.onc_expected_cost_model: (
        f"SELECT claim_id, cost FROM ({CLEAN_CLAIMS}) WHERE fill_date >= '2024-07-01'",
        lambda cost: 0 < cost < math.inf,
    ),
    sales.sales_demand_forecast: (
        f"""
        WITH sold AS (
            SELECT drug_name, date_trunc('month', txn_date)::DATE AS month, trx FROM ({CLEAN_SALES})
            WHERE drug_name IS NOT NULL AND trx IS NOT NULL
        ), wanted AS (
            SELECT DISTINCT drug_name, make_date(2024, unnest([10, 11, 12]), 1) AS month
            FROM sold WHERE sold.month < '2024-10-01'
        )
        SELECT drug_name, month, coalesce(sum(trx), 0)::DECIMAL(20, 2) AS actual_trx
        FROM wanted LEFT JOIN sold USING (drug_name, month) GROUP BY ALL
        """,
        lambda forecast: 0 <= forecast < math.inf,
    ),
    sales.sales_prescriber_segments: (
        f"SELECT npi, sum(trx)::DECIMAL(20, 2) AS provider_trx {PRESCRIBED_SALES_SQL} GROUP BY ALL",
        lambda segment: segment in range(6),
    ),
}


@pytest.mark.parametrize("model", SCORED_ROWS, ids=lambda model: model.__name__)
def test_every_row_has_valid_prediction(spark, data_dir, model):
    expected_sql, is_valid = SCORED_ROWS[model]
    result_df = model(spark, data_dir)
    assert_matches_sql(result_df.select(result_df.columns[:-1]), expected_sql, data_dir)
    assert all(is_valid(row[-1]) for row in collect_rows(result_df))


@pytest.mark.parametrize(
    ("model", "least_area", "most_bias"),
    [
        (claims_rejection_model, 0.68, 0.05),
        (oncology.onc_discontinuation_model, 0.70, 0.08),
    ],
)
def test_risk_models_meet_holdout_auc_and_bias_thresholds(
    spark, medium_dir, model, least_area, most_bias
):
    scored_rows = [row[-2:] for row in collect_rows(model(spark, medium_dir))]
    assert area_under_roc(scored_rows) >= least_area
    assert (
        abs(fmean(probability - label for label, probability in scored_rows))
        <= most_bias
    )


def test_expected_cost_holdout_error_is_within_tolerance(spark, medium_dir):
    scored_rows = collect_rows(
        oncology.onc_expected_cost_model(spark, medium_dir).where("cost > 0")
    )
    assert (
        median(abs(predicted / float(cost) - 1) for _, cost, predicted in scored_rows)
        <= 0.13
    )


def test_forecast_holdout_error_is_within_tolerance(spark, large_dir):
    monthly_trx = [
        (float(row[2]), row[3])
        for row in collect_rows(sales.sales_demand_forecast(spark, large_dir))
    ]
    total_abs_error = sum(abs(actual - forecast) for actual, forecast in monthly_trx)
    assert total_abs_error <= 0.2 * sum(abs(actual) for actual, _ in monthly_trx)


def test_segments_explain_variance_in_drug_shares(spark, medium_dir):
    volumes = run_sql(
        f"SELECT npi, drug_name, trx::DOUBLE AS trx {PRESCRIBED_SALES_SQL}", medium_dir
    )
    shares_pdf = volumes.to_pandas().pivot_table(
        "trx", "npi", "drug_name", "sum", fill_value=0
    )
    shares_pdf = shares_pdf.div(shares_pdf.sum(axis="columns"), axis="index")
    providers_pdf = sales.sales_prescriber_segments(spark, medium_dir).toPandas()
    segments = providers_pdf.set_index("npi").segment
    within_cluster_sse = (
        (shares_pdf - shares_pdf.groupby(segments).transform("mean"))
        .pow(2)
        .to_numpy()
        .sum()
    )
    assert set(segments) == set(range(6))
    assert (
        within_cluster_sse
        <= 0.8 * (shares_pdf - shares_pdf.mean()).pow(2).to_numpy().sum()
    )


def test_equal_drug_shares_map_to_same_segment_regardless_of_volume(spark):
    volumes = [
        ("1", "A", "0.10"),
        ("1", "B", "0.20"),
        ("2", "A", "7"),
        ("2", "B", "14"),
        ("3", "A", "1"),
    ]
    records = [
        {"npi": npi, "drug_name": drug, "trx": Decimal(trx)}
        for npi, drug, trx in volumes
    ]
    result_df = prescriber_segments(make_df(spark, tables.RAW_SALES, records), 6)
    segment_by_npi = dict(collect_rows(result_df.select("npi", "segment")))
    assert segment_by_npi["1"] == segment_by_npi["2"] != segment_by_npi["3"]


def test_segments_separate_providers_differing_only_in_rare_drugs(spark):
    common = [
        {"npi": "big", "drug_name": f"D{n}", "trx": Decimal(900)} for n in range(1200)
    ]
    rare = [
        {"npi": str(n), "drug_name": f"R{n % 6}", "trx": Decimal(1)} for n in range(600)
    ]
    result_df = prescriber_segments(make_df(spark, tables.RAW_SALES, common + rare), 6)
    pairs = collect_rows(
        result_df.where("npi != 'big'").selectExpr("int(npi) % 6", "segment").distinct()
    )
    assert sorted(segment for _, segment in pairs) == list(range(6))


def test_risk_model_learns_per_category_effects_at_high_cardinality(spark):
    train_df = spark.range(40_000).selectExpr(
        "id AS hospital", "int(id % 2) AS rejected"
    )
    scored_df = RiskModel("rejected", ["hospital"], shrinkage=0.01).fit_and_score(
        train_df, train_df
    )
    assert scored_df.where("abs(probability - rejected) > 0.25").isEmpty()


def forecast_october_trx(spark, trx_by_month):
    records = [
        {"drug_name": "A", "txn_date": month, "trx": Decimal(trx)}
        for month, trx in trx_by_month
    ]
    return (
        forecast_demand(make_df(spark, tables.RAW_SALES, records), OCTOBER, 1)
        .first()
        .forecast_trx
    )


@pytest.mark.parametrize("stray_year", [1, 2022])
def test_forecast_is_robust_to_isolated_prelaunch_sale(spark, stray_year):
    launch_trx = [(date(2024, month, 1), 1000) for month in (7, 8, 9)]
    forecast = forecast_october_trx(spark, [(date(stray_year, 1, 1), 1), *launch_trx])
    assert forecast == pytest.approx(1000, rel=0.1)


def test_forecast_learns_yearly_seasonality_from_historical_sales(spark):
    def compute_seasonal_trx(month):
        return round(100 + 40 * math.cos((month - 10) * math.pi / 6))

    historical_trx = [
        (date(year, n, 1), compute_seasonal_trx(n))
        for year in range(2012, 2019)
        for n in range(1, 13)
    ]
    recent_trx = [
        (date(2024, month, 1), compute_seasonal_trx(month))
        for month in (4, 5, 6, 7, 8, 9)
    ]
    assert forecast_october_trx(spark, historical_trx + recent_trx) == pytest.approx(
        140, rel=0.03
    )
    assert forecast_october_trx(spark, recent_trx) < 125


def test_forecast_is_zero_for_drug_without_recent_sales(spark):
    assert (
        forecast_october_trx(
            spark, [(date(2023, month, 1), 500) for month in range(1, 13)]
        )
        == 0
    )


def test_forecast_is_robust_to_duplicates(spark):
    def make_sale(month):
        return {"drug_name": "A", "txn_date": month, "trx": Decimal(100)}

    baseline_sales = [
        make_sale(date(year, month, 1))
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
    ]
    with_duplicates_df = make_df(
        spark, tables.RAW_SALES, baseline_sales + [make_sale(date(2024, 5, 1))] * 500
    )
    forecasts = [
        row[-1] for row in collect_rows(forecast_demand(with_duplicates_df, OCTOBER, 3))
    ]
    assert forecasts == pytest.approx([100] * 3, rel=0.2)


def test_expected_cost_is_robust_to_duplicates(spark, small_dir):
    clean_df = oncology.onc_clean(spark, small_dir)
    master_dfs = tables.DRUG_MDM.read(spark, small_dir), tables.PAYER_MDM.read(
        spark, small_dir
    )
    claim = (
        clean_df.dropna().where("year(fill_date) = 2022 AND cost > 0").first().asDict()
    )
    duplicates_df = make_df(
        spark, tables.RAW_CLAIMS_RX, [claim | {"cost": claim["cost"] * 3}] * 1200
    )
    scored_rows = collect_rows(
        predict_expected_costs(clean_df.union(duplicates_df), *master_dfs, JULY).where(
            "cost > 0"
        )
    )
    assert (
        median(abs(predicted / float(cost) - 1) for _, cost, predicted in scored_rows)
        <= 0.13
    )


def overwrite_future_values(df, date_column, cutoff_date, column, value):
    is_future = F.col(date_column) >= cutoff_date
    return df.withColumn(column, F.when(is_future, value).otherwise(F.col(column)))


def test_future_statuses_do_not_leak_into_rejection_risk(spark, small_dir):
    raw_df = tables.RAW_CLAIMS.read(spark, small_dir).where(
        "payment_status IN ('PAID', 'REJECTED')"
    )
    master_dfs = tables.DRUG_MASTER.read(spark, small_dir), tables.ICD_MASTER.read(
        spark, small_dir
    )
    modified_df = overwrite_future_values(
        raw_df, "claim_date", JULY, "payment_status", "REJECTED"
    )
    scored_dfs = (
        score_rejection_risk(df, *master_dfs, JULY).drop("rejected")
        for df in (raw_df, modified_df)
    )
    assert_same_rows(*scored_dfs)


def test_future_fills_do_not_leak_into_therapy_start_features(spark, awkward_dir):
    clean_df = oncology.onc_clean(spark, awkward_dir)
    payers_df = tables.PAYER_MDM.read(spark, awkward_dir)
    fills_df = layers.build_fills(clean_df, tables.DRUG_MDM.read(spark, awkward_dir))
    cutoff_date = date(2022, 3, 1)
    full_history_df = therapy_starts(fills_df, payers_df).where(
        F.col("start_date") <= cutoff_date
    )
    point_in_time_df = therapy_starts(
        fills_df.where(F.col("fill_date") <= cutoff_date), payers_df
    )
    assert_same_rows(
        full_history_df.drop("stopped_early"), point_in_time_df.drop("stopped_early")
    )


def test_future_costs_do_not_leak_into_expected_cost(spark, small_dir):
    clean_df = oncology.onc_clean(spark, small_dir)
    master_dfs = tables.DRUG_MDM.read(spark, small_dir), tables.PAYER_MDM.read(
        spark, small_dir
    )
    modified_df = overwrite_future_values(clean_df, "fill_date", JULY, "cost", 1)
    assert_same_rows(
        *(
            predict_expected_costs(df, *master_dfs, JULY).drop("cost")
            for df in (clean_df, modified_df)
        )
    )


def test_future_sales_do_not_leak_into_forecast(spark, small_dir):
    clean_df = sales.sales_clean(spark, small_dir)
    history_df = clean_df.where(F.col("txn_date") < OCTOBER)
    assert_same_rows(
        *(
            forecast_demand(df, OCTOBER, 3).drop("actual_trx")
            for df in (clean_df, history_df)
        )
    )


def test_scoring_succeeds_in_session_with_observed_metrics(spark, small_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert collect_rows(oncology.onc_expected_cost_model(spark, small_dir))
