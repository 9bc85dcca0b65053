"""Tests for oncology claims: hand-computed results, warehouse layers, ingestion and corrections."""

import re
from datetime import date, datetime, timedelta

import pytest

from rxmill.operators.skew import (
    HOT_GROUP_ROWS_CONF,
    TASK_ROWS_CONF,
    get_shuffle_partitions,
    tasks_sized_for,
)
from rxmill.plans.oncology import jobs, journeys, layers, measures, queries, sql, supply
from rxmill.plans.oncology import landing as claims_landing
from rxmill.plans.oncology.landing import ClaimsLanding
from rxmill.plans.oncology.switching import Market, switch_flags
from rxmill.sources import files, versioned
from rxmill.sources.csv_files import CsvFolder
from rxmill.sources.inline import inline_table
from rxmill.sources.landing import LoadLog
from rxmill.sources.tables import DRUG_MDM, RAW_CLAIMS_RX
from rxmill.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.faults import inject_failure_before
from tests.support.tables import make_df, write_table
from tests.support.work import rows_staged_by


def day(offset):
    return None if offset is None else date(2024, 1, 1) + timedelta(days=offset)


def make_fills_df(spark, *rows):
    """Build a fills DataFrame from (patient, drug, day offset, days supply) tuples."""
    dated_rows = [
        (patient, drug, day(offset), days) for patient, drug, offset, days in rows
    ]
    return inline_table(
        spark,
        dated_rows,
        "patient_id int, drug_name string, fill_date date, days_supply int",
    )


def test_simple_adherence_is_uncapped_and_persistence_requires_90_days(spark):
    days_by_patient = {1: [0], 2: [0, 30], 3: [0, 89], 4: [0, 90], 5: [None]}
    rows = [
        (patient, "A", n, 30) for patient, days in days_by_patient.items() for n in days
    ]
    expected = [
        (1, None, 0),
        (2, 2.0, 0),
        (3, 60 / 89, 0),
        (4, 60 / 90, 1),
        (5, None, 0),
    ]
    assert_same_rows(
        measures.compute_adherence(make_fills_df(spark, *rows)).drop("drug_name"),
        expected,
    )


def test_switch_requires_strictly_earlier_competitor_claim(spark):
    competitor_fills = [
        (1, "Rival", 4, 1),
        (2, "Rival", 5, 1),
        (3, "Rival", 6, 1),
        (4, "Rival", None, 1),
    ]
    claims_df = make_fills_df(
        spark, *competitor_fills, *((patient, "Ours", 5, 1) for patient in range(1, 6))
    )
    flags_df = switch_flags(claims_df, Market("Ours", ["Rival"])).drop("drug_name")
    assert_same_rows(flags_df, [(1, 1), (2, 0), (3, 0), (4, 0), (5, 0)])


def test_dated_claim_with_lowest_id_is_marked_new(spark):
    claim = {"patient_id": 1, "provider_id": 1, "drug_ndc": "unknown", "quantity": 1}
    dates = [(1, None), (2, day(0)), (2, day(0)), (3, day(0))]
    raw_df = make_df(
        spark,
        RAW_CLAIMS_RX,
        [claim | {"claim_id": i, "fill_date": d} for i, d in dates],
    )
    fact_df = layers.build_claims_fact(
        layers.map_drugs(raw_df, make_df(spark, DRUG_MDM, []))
    )
    expected = [(1, "Refill"), (2, "New"), (2, "Refill"), (3, "Refill")]
    assert_same_rows(fact_df.select("claim_id", "claim_type"), expected)


def test_line_of_therapy_window_is_measured_from_line_start(spark):
    starts = {"B": 0, "A": 28, "C": 29, "D": 57, "E": 58}
    lines_df = journeys.lines_of_therapy(
        make_fills_df(spark, *((1, d, n, 1) for d, n in starts.items())), 28
    )
    expected = [
        (1, day(0), day(29), "A+B"),
        (2, day(29), day(58), "C+D"),
        (3, day(58), None, "E"),
    ]
    assert_same_rows(lines_df.drop("patient_id"), expected)


def test_early_refills_carry_forward(spark):
    fills_df = make_fills_df(
        spark, (1, "A", 0, 30), (1, "A", 0, 10), (1, "A", 10, 30), (1, "A", 99, 30)
    )
    coverage_df = supply.compute_days_covered(
        fills_df, period_days=180, adherent_percent=61
    )
    assert_same_rows(coverage_df, [(1, "A", day(0), 100, 61, 0.61, True)])


def test_episode_ends_when_gap_exceeds_60_days(spark):
    fills_df = make_fills_df(
        spark, (1, "A", 0, 30), (1, "A", 5, 1), (1, "A", 90, 10), (1, "A", 161, 1)
    )
    episodes_df = supply.build_episodes(fills_df, 60).drop(*layers.THERAPY_KEY)
    assert_same_rows(
        episodes_df, [(1, day(0), day(99), 3, None), (2, day(161), day(161), 1, 61)]
    )


def test_max_days_supply_does_not_overflow(spark):
    max_int = 2**31 - 1
    fills_df = make_fills_df(
        spark, (1, "A", 0, max_int), (1, "A", 1, max_int), (1, "B", 1, max_int)
    )
    assert_same_rows(supply.concurrent_drugs(fills_df), [("A", "B", 1, max_int)])
    expected_active = [
        ("A", day(0), 1),
        ("A", day(1), 1),
        ("B", day(0), 0),
        ("B", day(1), 1),
    ]
    assert_same_rows(supply.count_active_patients(fills_df), expected_active)
    assert_same_rows(
        supply.compute_days_covered(fills_df, 180, 80).select("pdc"), [(1.0,), (1.0,)]
    )


def test_rerun_after_failure_overwrites_every_layer(
    spark, small_dir, awkward_dir, tmp_path
):
    with inject_failure_before(
        Warehouse, "write", lambda _, name, df: name == "fact.claims"
    ):
        jobs.onc_monthly_kpi_job(spark, small_dir, str(tmp_path))
    jobs.onc_monthly_kpi_job(spark, awkward_dir, str(tmp_path))
    mdm_tables = ("drug_mdm", "payer_mdm", "provider_mdm", "geography_mdm")
    for table, reference_sql in {
        **{f"mdm.{name}": f"FROM {name}" for name in mdm_tables},
        "stg.clean_claims": sql.CLEAN_CLAIMS,
        "stg.mapped_claims": sql.MAPPED_CLAIMS,
        "stg.repeated_claims": sql.DUPLICATE_CLAIMS,
        "fact.claims": sql.CLAIMS_FACT,
        "fact.patients": sql.PATIENT_FACT,
        "int.rolling_claims": sql.ROLLING_CLAIMS,
        "int.adherence_persistence": sql.ADHERENCE_PERSISTENCE,
        "bus.switch_flags": sql.SWITCH_FLAGS,
        "rpt.monthly_kpis": sql.MONTHLY_KPIS,
    }.items():
        assert_matches_sql(
            Warehouse(spark, str(tmp_path)).read(table), reference_sql, awkward_dir
        )


def test_weekly_report_reconciles_with_fact_table(
    spark, small_dir, awkward_dir, tmp_path
):
    fact_df = jobs.onc_claims_fact_job(spark, awkward_dir, str(tmp_path))
    jobs.onc_weekly_kpi_job(spark, small_dir, str(tmp_path))
    report_df = jobs.onc_weekly_kpi_job(spark, awkward_dir, str(tmp_path))
    totals_df = report_df.groupBy().sum("total_claims", "new_patient_starts")
    assert collect_rows(totals_df) == [
        (fact_df.count(), fact_df.where("claim_type = 'New'").count())
    ]


@pytest.mark.parametrize("hot_group_rows", ["8", "20000"])
def test_edge_case_claims_match_sql_with_and_without_skew_handling(
    spark, configure, tmp_path, hot_group_rows
):
    configure({HOT_GROUP_ROWS_CONF: hot_group_rows})
    ndc_names = [
        ("q", "Quelvatra"),
        ("q", "Quelvatra"),
        ("d", "Dorzumel"),
        ("nameless", None),
    ]
    drugs = [
        {"drug_id": n, "ndc_code": c, "drug_name": d}
        for n, (c, d) in enumerate(ndc_names)
    ]
    claim = {"claim_id": 1, "provider_id": 1, "quantity": 1}
    history = [
        claim | {"drug_ndc": ndc, "fill_date": day(offset), "days_supply": days}
        for ndc in ("q", "d", "nameless", "unlisted", None)
        for offset, days in [
            (None, 30),
            (-1, 30),
            (0, None),
            (0, 7),
            (5, -1),
            (6, 0),
            (99, 30),
        ]
    ]
    histories = {
        1: history * 30,
        2: history,
        3: history[:1],
        4: history[2:4],
        None: history,
    }
    claims = [
        row | {"patient_id": patient}
        for patient, rows in histories.items()
        for row in rows
    ]
    write_table(tmp_path, DRUG_MDM, drugs)
    write_table(tmp_path, RAW_CLAIMS_RX, claims, pieces=3)
    report_df = jobs.onc_weekly_kpi_job(spark, str(tmp_path))
    assert_matches_sql(report_df, sql.WEEKLY_KPIS, str(tmp_path))


def test_target_and_competitors_are_configurable(spark, awkward_dir):
    report_df = jobs.onc_weekly_kpi_job(
        spark, awkward_dir, target="Hexbriva", competitors=["Quelvatra"]
    )
    reference_sql = sql.WEEKLY_KPIS.replace("= 'Quelvatra'", "= 'Hexbriva'")
    reference_sql = reference_sql.replace("('Dorzumel', 'Hexbriva')", "('Quelvatra')")
    assert_matches_sql(report_df, reference_sql, awkward_dir)


def test_monthly_report_supports_calendar_yoy(spark, awkward_dir):
    report_rows = queries.onc_kpi_monthly(
        spark, awkward_dir, calendar_yoy=True
    ).collect()
    patient_counts = {row[:4]: row.unique_patients for row in report_rows}
    assert any(row.yoy_patient_growth for row in report_rows)
    for row in report_rows:
        prior_year_count = row.year and patient_counts.get((row.year - 1, *row[1:4]))
        expected = prior_year_count and pytest.approx(
            row.unique_patients / prior_year_count - 1
        )
        assert row.yoy_patient_growth == expected


def test_restarted_merge_processes_remaining_years(spark, awkward_dir, tmp_path):
    with inject_failure_before(
        files, "publish_text", lambda _, folder, name, text: name.endswith("3.json")
    ):
        jobs.onc_corrections_merge(spark, awkward_dir, str(tmp_path))
    merged_df = jobs.onc_corrections_merge(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(merged_df, sql.CURRENT_CLAIMS, awkward_dir)


def test_merge_stages_only_matched_or_changed_claims(spark, tmp_path):
    claims_2023 = [
        {"claim_id": i, "created_at": datetime(2023, 5, 1)} for i in range(10)
    ]
    claims_2024 = [
        {"claim_id": i, "created_at": datetime(2024, 5, 1)} for i in range(5, 1000)
    ]
    write_table(tmp_path, RAW_CLAIMS_RX, claims_2023 + claims_2024)
    with rows_staged_by(versioned) as staged_counts:
        merged_df = jobs.onc_corrections_merge(spark, str(tmp_path))
    assert_matches_sql(merged_df, sql.CURRENT_CLAIMS, str(tmp_path))
    # Each upserted row is staged once. The five corrected claims are also staged as matched
    # rows and as superseded rows.
    assert sum(staged_counts) == len(claims_2023 + claims_2024) + 2 * 5


@pytest.fixture
def inbox(tmp_path):
    """Create a directory of synthetic claim files, including deliberately corrupt records."""
    valid_line = (
        "1,2,3,4,00001-0001-01,2024-01-31,30,30,9.99,J1,2024-03-10 02:30:00.000001"
    )
    contents = {
        "sound.csv": [valid_line, valid_line, '2,,,,"",,,,,,'],
        "faulty.csv": [
            valid_line,
            valid_line.replace("J1", "J" * 21),
            valid_line.replace("9.99", "much"),
            "1,2",
        ],
        "empty.csv": [],
    }
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for name, lines in contents.items():
        (inbox_dir / name).write_text(
            "\n".join([",".join(RAW_CLAIMS_RX.columns), *lines])
        )
    return inbox_dir


def test_files_load_exactly_once_after_failure(spark, inbox, tmp_path):
    landing = ClaimsLanding(spark, str(tmp_path / "out"))
    with inject_failure_before(LoadLog, "append"):
        landing.load(str(inbox))
    assert landing.load(str(inbox)) == ["empty.csv", "faulty.csv", "sound.csv"]
    assert landing.load(str(inbox)) == []
    (inbox / "again.csv").write_text((inbox / "sound.csv").read_text())
    log_df = jobs.onc_landing_job(
        spark, str(inbox), str(tmp_path / "out"), splittable=True
    )

    assert sorted(collect_rows(log_df.dropna().drop("load_time"))) == [
        (1, "empty.csv", 0, 0, "LOADED"),
        (2, "faulty.csv", 1, 3, "PARTIAL"),
        (3, "sound.csv", 3, 0, "LOADED"),
        (4, "again.csv", 3, 0, "LOADED"),
    ]
    valid_row = (1, "00001-0001-01", datetime(2024, 3, 10, 2, 30, 0, 1))
    landed_df = landing.zone.landed().select("claim_id", "drug_ndc", "created_at")
    assert_same_rows(landed_df, [valid_row] * 5 + [(2, "", None)] * 2)
    quarantined_df = landing.zone.quarantine().selectExpr(
        "load_name", "reason", "raw_record LIKE '%much%'"
    )
    reasons = [("TOO_LONG", None), ("UNREADABLE", True), ("UNREADABLE", False)]
    assert_same_rows(quarantined_df, [("faulty.csv", *reason) for reason in reasons])


def test_claims_load_without_staging(spark, inbox, tmp_path):
    with rows_staged_by(claims_landing) as staged_counts:
        log_df = jobs.onc_landing_job(spark, str(inbox), str(tmp_path / "out"))
    assert collect_rows(log_df.groupBy().sum("row_count", "rejected_rows")) == [(4, 3)]
    assert sum(staged_counts) == 0


def test_load_log_reflects_files_resent_after_failure(
    any_route, spark, inbox, tmp_path
):
    with inject_failure_before(LoadLog, "append"):
        jobs.onc_landing_job(spark, str(inbox), str(tmp_path / "out"))
    (inbox / "faulty.csv").write_text((inbox / "sound.csv").read_text())
    (inbox / "sound.csv").write_text((inbox / "empty.csv").read_text())
    log_df = jobs.onc_landing_job(spark, str(inbox), str(tmp_path / "out"))
    expected = [("empty.csv", 0, 0), ("faulty.csv", 3, 0), ("sound.csv", 0, 0)]
    assert_same_rows(log_df.select("file_name", "row_count", "rejected_rows"), expected)


def test_null_and_duplicate_claims_are_counted_for_any_file_name(spark, tmp_path):
    file_names = ["with space.csv", "50%+[é]*{1}=a:b/c.csv", "%41", "A", "007", "7", ""]
    # Synthetic claims; the last one's NDC exceeds the maximum length.
    claims = [
        {"claim_id": 1},
        {"claim_id": 1},
        {},
        {"claim_id": 2, "drug_ndc": "9" * 21},
    ]
    file_names_df = inline_table(spark, zip(file_names), "file_name string")
    folder = CsvFolder(spark, str(tmp_path / "in"), list(RAW_CLAIMS_RX.columns))
    folder.write(
        make_df(spark, RAW_CLAIMS_RX, claims).crossJoin(file_names_df), file_names
    )
    log_df = jobs.onc_landing_job(spark, folder.path, str(tmp_path / "out [1]"))
    expected = [(name, 3, 1, "PARTIAL") for name in file_names]
    assert_same_rows(log_df.drop("load_id", "load_time"), expected)


def test_missing_created_at_column_defaults_to_load_time(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "header\n1,2,3,4,code,2024-01-31,30,30,9.99,J1\n"
    )
    landing = ClaimsLanding(spark, str(tmp_path / "out"))
    landing.load(str(tmp_path / "in"), has_created_at=False)
    delay = (
        landing.log.read().first().load_time - landing.zone.landed().first().created_at
    )
    assert timedelta(0) <= delay < timedelta(minutes=5)


@pytest.mark.parametrize("report", [queries.onc_kpi_monthly, queries.onc_kpi_weekly])
def test_patient_claims_are_sorted_once_in_bounded_partitions(
    spark, small_dir, configure, capsys, report
):
    configure({TASK_ROWS_CONF: "50"})
    report(spark, small_dir).explain()
    plan = capsys.readouterr().out
    claim_count = queries.onc_drug_mapping(spark, small_dir).count()
    post_shuffle_plan, num_partitions, _ = re.split(
        r"hashpartitioning\(patient_id#\w+, (\d+)\)", plan
    )
    assert (
        int(num_partitions)
        == -(-claim_count // 50)
        > get_shuffle_partitions(spark.range(1))
    )
    assert post_shuffle_plan.count("Sort [patient_id") == 1


def test_shuffle_partitions_scale_with_row_count_only_inside_context(spark, configure):
    configure({TASK_ROWS_CONF: "10", "spark.sql.shuffle.partitions": "4"})
    for row_count, expected_partitions in [(0, 4), (40, 4), (201, 21)]:
        df = spark.range(row_count)
        with tasks_sized_for(df):
            assert get_shuffle_partitions(df) == expected_partitions
        assert get_shuffle_partitions(df) == 4
        assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
