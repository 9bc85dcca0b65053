"""End-to-end report tests on small synthetic datasets with hand-computed expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from rxmill.plans.feed import queries as feed
from rxmill.plans.oncology import jobs
from rxmill.plans.oncology import queries as oncology
from rxmill.plans.sales import queries as sales
from rxmill.plans.workforce import queries as workforce
from rxmill.sources import tables
from tests.support.compare import assert_same_rows
from tests.support.tables import make_records, write_table

Q, D, H = "Quelvatra", "Dorzumel", "Hexbriva"
JAN, FEB, MAR, JUL = (date(2024, month, 1) for month in (1, 2, 3, 7))


def write_claims(data_dir, claims):
    """Write pharmacy claims and small MDM tables. NDC "hh" is duplicated in the drug table."""
    claim_records = [
        {"claim_id": 0, "provider_id": 1, "quantity": 1} | claim for claim in claims
    ]
    drugs = make_records(
        "ndc_code drug_name", ("q", Q), ("d", D), ("h", H), ("hh", H), ("hh", H)
    )
    payers = make_records(
        "payer_id payer_type", (1, "Commercial"), (2, "Medicare"), (3, "Medicaid")
    )
    geography = make_records(
        "provider_id state region", (1, "NY", "East"), (2, "NJ", "East")
    )
    write_table(data_dir, tables.RAW_CLAIMS_RX, claim_records)
    write_table(data_dir, tables.DRUG_MDM, drugs)
    write_table(data_dir, tables.PAYER_MDM, payers)
    write_table(data_dir, tables.GEOGRAPHY_MDM, geography)
    write_table(data_dir, tables.PROVIDER_MDM, [{"provider_id": i} for i in range(4)])
    return str(data_dir)


@pytest.fixture(scope="module")
def brand_dir(tmp_path_factory):
    claims = make_records(
        "claim_id patient_id provider_id payer_id drug_ndc fill_date days_supply",
        # Starts a competitor and the target on the same day, then refills in another state 100 days
        # later. Including the undated claim, days supply totals 80, so adherence is 0.8.
        (1, 1, 1, 1, "d", date(2024, 1, 2), 30),
        (2, 1, 1, 1, "q", date(2024, 1, 2), 30),
        (3, 1, 2, 2, "q", date(2024, 4, 11), 30),
        (4, 1, 1, 9, "q", None, 20),
        # Two fills four days apart: adherence is 8 / 4.
        (5, 2, 1, 3, "q", date(2024, 1, 3), 4),
        (6, 2, 1, 3, "q", date(2024, 1, 7), 4),
        # One fill each for the target drug, a duplicated NDC and an unmapped NDC.
        (7, 3, 1, 1, "q", date(2024, 2, 5), 30),
        (8, 4, 2, 2, "hh", date(2024, 2, 5), 30),
        (9, 4, 7, 2, "??", date(2024, 2, 5), 30),
    )
    claims_with_cost = [claim | {"cost": Decimal(10)} for claim in claims]
    return write_claims(tmp_path_factory.mktemp("brand"), claims_with_cost)


@pytest.mark.parametrize("make", [oncology.onc_kpi_monthly, jobs.onc_monthly_kpi_job])
def test_all_monthly_measures(spark, brand_dir, make):
    group_keys = [
        (2024, 1, Q, "NY"),
        (2024, 2, Q, "NY"),
        (2024, 4, Q, "NJ"),
        (None, None, Q, "NY"),
        (2024, 1, D, "NY"),
        (2024, 2, H, "NJ"),
        (2024, 2, None, None),
    ]
    measures = {
        "total_claims": [3, 1, 1, 1, 1, 2, 1],
        "unique_patients": [2, 1, 1, 1, 1, 1, 1],
        "new_patient_starts": [2, 1, 0, 0, 1, 1, 1],
        "refill_rate": [1 / 3, 0.0, 1.0, 1.0, 0.0, 0.5, 0.0],
        "adherence_pdc": [(0.8 + 2 + 2) / 3, None, 0.8, 0.8, None, None, None],
        "persistence_rate": [0.5, 0.0, 1.0, 1.0, 0.0, 0.0, None],
        "discontinuation_rate": [0.5, 1.0, 0.0, 0.0, 1.0, 1.0, None],
        "avg_claims_per_patient": [1.5, 1.0, 1.0, 1.0, 1.0, 2.0, 1.0],
        "payer_commercial_pct": [100 / 3, 100.0, 0.0, 0.0, 100.0, 0.0, 0.0],
        "payer_medicare_pct": [0.0, 0.0, 100.0, 0.0, 0.0, 100.0, 100.0],
        "payer_medicaid_pct": [200 / 3, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0],
        "state_total_claims": [3, 1, 1, 1, 1, 2, 1],
        "r3m_claims_avg": [3.0, 2.0, 5 / 3, None, 1.0, 2.0, None],
        "r6m_claims_avg": [3.0, 2.0, 5 / 3, None, 1.0, 2.0, None],
        "yoy_patient_growth": [None, -0.5, None, 0.0, None, None, None],
        "provider_adoption_rate": [0.25] * 7,
        "switch_rate": [0.0, 0.0, 1.0, 0.0, None, None, None],
    }
    report_df = make(spark, brand_dir)
    assert report_df.columns == ["year", "month", "drug_name", "state", *measures]
    rows = zip(group_keys, *measures.values(), strict=True)
    assert_same_rows(report_df, [(*key, *values) for key, *values in rows])


def test_rolling_means_cover_three_and_six_observed_months(spark, tmp_path):
    claims_per_month = {1: 7, 2: 1, 4: 2, 5: 3, 7: 4, 8: 5, 12: 6}
    fill_dates = [
        date(2024, month, 1)
        for month, count in claims_per_month.items()
        for _ in range(count)
    ]
    fills = [(i % 2 + 1, i, "q", fill_date) for i, fill_date in enumerate(fill_dates)]
    data_dir = write_claims(
        tmp_path, make_records("provider_id patient_id drug_ndc fill_date", *fills)
    )
    december_df = oncology.onc_kpi_monthly(spark, data_dir).where("month = 12")
    assert_same_rows(
        december_df.select("r3m_claims_avg", "r6m_claims_avg"), [(5.0, 3.5)] * 2
    )


def test_all_weekly_measures(spark, brand_dir):
    expected = [
        (2024, 1, Q, 2, 2, 2, 0.0, 1.4, 0.5, 0.0),
        (2024, 2, Q, 1, 1, 0, 1.0, 2.0, 0.0, 0.0),
        (2024, 6, Q, 1, 1, 1, 0.0, None, 0.0, 0.0),
        (2024, 15, Q, 1, 1, 0, 1.0, 0.8, 1.0, 1.0),
        (None, None, Q, 1, 1, 0, 1.0, 0.8, 1.0, 0.0),
        (2024, 1, D, 1, 1, 1, 0.0, None, 0.0, None),
        (2024, 6, H, 2, 1, 1, 0.5, None, 0.0, None),
        (2024, 6, None, 1, 1, 1, 0.0, None, None, None),
    ]
    assert_same_rows(oncology.onc_kpi_weekly(spark, brand_dir), expected)


def test_patient_in_two_states_is_counted_once_per_region(spark, brand_dir):
    report_df = oncology.onc_state_utilization(spark, brand_dir).where(
        f"drug_name = '{Q}'"
    )
    totals = (6, 3, Decimal(60), 100 / 3, 100 / 6, 100 / 3)
    expected = [
        ("state", Q, "East", "NY", 5, 3, Decimal(50), 40.0, 0.0, 40.0),
        ("state", Q, "East", "NJ", 1, 1, Decimal(10), 0.0, 100.0, 0.0),
        ("region", Q, "East", None, *totals),
        ("national", Q, None, None, *totals),
    ]
    assert_same_rows(report_df, expected)


@pytest.fixture(scope="module")
def journey_dir(tmp_path_factory):
    fills = make_records(
        "patient_id drug_ndc fill_date days_supply",
        # Switches after the first drug's supply ends, and restarts after a long gap.
        (1, "d", JAN, 30),
        (1, "q", FEB, 30),
        (1, "q", JUL, 30),
        # Starts two add-on drugs on the same day while the first drug is still active.
        (2, "d", JAN, 170),
        (2, "q", MAR, 30),
        (2, "h", MAR, 30),
        # Stays on one drug, refilling early.
        (3, "q", FEB, 40),
        (3, "q", MAR, 80),
    )
    return write_claims(tmp_path_factory.mktemp("journeys"), fills)


def test_switch_matrix(spark, journey_dir):
    expected = [(D, Q, 2, (31 + 60) / 2, 1.0), (D, H, 1, 60.0, 1.0)]
    assert_same_rows(oncology.onc_switch_matrix(spark, journey_dir), expected)


def test_persistence_curve_censors_patients_still_on_therapy(spark, journey_dir):
    expected = [
        (D, 0, 2, 2, 0.0),
        (H, 0, 1, 1, 0.0),
        (Q, 0, 3, 1, 2 / 3),
        (Q, 29, 2, 1, 1 / 3),
    ]
    assert_same_rows(oncology.onc_persistence_curve(spark, journey_dir), expected)


def test_cohort_retention_counts_patients_returning_after_gap(spark, journey_dir):
    cohorts_df = oncology.onc_cohort_retention(spark, journey_dir).where(
        f"drug_name = '{Q}'"
    )
    february_cohort = [
        (Q, FEB, 0, 2, 2, 1.0),
        (Q, FEB, 1, 1, 2, 0.5),
        (Q, FEB, 5, 1, 2, 0.5),
    ]
    assert_same_rows(cohorts_df, [*february_cohort, (Q, MAR, 0, 1, 1, 1.0)])


def test_source_of_business(spark, journey_dir):
    expected = [
        (D, JAN, "NEW_TO_THERAPY", 2, 1.0),
        (Q, FEB, "SWITCH", 1, 0.5),
        (Q, FEB, "NEW_TO_THERAPY", 1, 0.5),
        (Q, MAR, "ADD_ON", 1, 1.0),
        (H, MAR, "ADD_ON", 1, 1.0),
        (Q, JUL, "RESTART", 1, 1.0),
    ]
    assert_same_rows(oncology.onc_source_of_business(spark, journey_dir), expected)


def test_overdue_refills_account_for_early_refills(spark, journey_dir):
    expected = [(2, D, date(2024, 6, 19), 13), (3, Q, date(2024, 5, 31), 32)]
    assert_same_rows(oncology.onc_overdue_refills(spark, journey_dir), expected)


def test_reversals_are_netted_in_reversal_month(spark, tmp_path):
    rows = [(JAN, 1, 100), (JAN, 1, 50), (JAN, -1, -50), (JAN, 0, 7), (FEB, -1, -100)]
    claims = [
        (1, "q", fill_date, quantity, Decimal(cost))
        for fill_date, quantity, cost in rows
    ]
    columns = "patient_id drug_ndc fill_date quantity cost"
    impact_df = oncology.onc_reversal_impact(
        spark, write_claims(tmp_path, make_records(columns, *claims))
    )
    assert_same_rows(
        impact_df, [(Q, JAN, 2, 1, 150, 100, 0.5), (Q, FEB, 0, 1, None, -100, None)]
    )


def test_tied_prescribers_share_decile(spark, tmp_path):
    volumes = [
        ("a", Q, 20),
        ("a", D, 30),
        ("b", D, 20),
        ("c", Q, 20),
        ("d", D, 10),
        ("e", D, -5),
    ]
    rows = [(npi, drug, Decimal(trx)) for npi, drug, trx in volumes]
    write_table(tmp_path, tables.RAW_SALES, make_records("npi drug_name trx", *rows))
    expected = [
        ("A", 50, 10, 0.4),
        ("B", 20, 5, 0.0),
        ("C", 20, 5, 1.0),
        ("D", 10, 1, 0.0),
    ]
    assert_same_rows(sales.sales_prescriber_deciles(spark, str(tmp_path)), expected)


def test_price_volume_bridge_decomposes_growth_and_skips_missing_year(spark, tmp_path):
    annual_sales = [(2021, 10, 100), (2022, 15, 180), (2024, 20, 200)]
    rows = [
        ("A", date(year, 6, 1), Decimal(trx), Decimal(value))
        for year, trx, value in annual_sales
    ]
    write_table(
        tmp_path,
        tables.RAW_SALES,
        make_records("drug_name txn_date trx sales_value", *rows),
    )
    effects = [(None,) * 3, (80.0, 50.0, 30.0), (None,) * 3]
    expected = [
        ("A", *row, *effect) for row, effect in zip(annual_sales, effects, strict=True)
    ]
    assert_same_rows(sales.sales_price_volume_bridge(spark, str(tmp_path)), expected)


def test_detects_changes_between_feed_deliveries(spark, tmp_path):
    snapshot_rows = [
        *(
            (JAN, "stays", None),
            (FEB, "stays", ""),
            (MAR, "stays", None),
            (MAR, "stays", None),
        ),
        *((JAN, "changes", "ill"), (FEB, "changes", "well"), (MAR, "changes", "well")),
        *((JAN, "returns", "ill"), (MAR, "returns", "ill")),
    ]
    records = make_records("delivered_on patient_id outcome", *snapshot_rows)
    write_table(
        tmp_path,
        tables.PATIENT_FEED,
        [row | {"line_of_therapy": "1L"} for row in records],
    )
    expected = [(JAN, patient, "ADDED") for patient in ("stays", "changes", "returns")]
    expected += [(FEB, "changes", "CHANGED"), (FEB, "returns", "REMOVED")]
    expected += [(MAR, "returns", "ADDED")]
    changes_df = feed.feed_delivery_changes(spark, str(tmp_path))
    assert_same_rows(changes_df.drop("line_of_therapy"), expected)


def test_repeated_punches_are_classified_as_double_taps_or_missed_punches(
    spark, tmp_path
):
    repeated_punches = [
        (0, "IN"),
        (5, "IN"),
        (3600, "IN"),
        (7200, "OUT"),
        (9000, "OUT"),
        (9900, "OUT"),
    ]
    events = [(1, *event) for event in repeated_punches] + [
        (2, 0, "IN"),
        (2, 60, "OUT"),
    ]
    rows = [
        (
            punch_id,
            employee_id,
            datetime(2024, 3, 4, 8) + timedelta(seconds=seconds),
            status,
        )
        for punch_id, (employee_id, seconds, status) in enumerate(events)
    ]
    punches = make_records("id employee_id punch_time status", *rows, rows[-1])
    write_table(tmp_path, tables.PUNCH_LOG, punches)
    assert_same_rows(
        workforce.punch_missed_punches(spark, str(tmp_path)), [(1, 2, 1, 1)]
    )
