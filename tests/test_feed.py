"""Tests for the file feed: landing, refresh, auditing and provider history.

All records are synthetic, and the invalid ones are intentionally malformed.
"""

from datetime import date
from decimal import Decimal

import pytest

from rxmill.plans.feed import jobs, provider_history, queries, sql
from rxmill.plans.feed.refresh import DeliveryLoadError, FeedRefresh
from rxmill.sources import files
from rxmill.sources.landing import LoadLog
from rxmill.sources.tables import PATIENT_FEED
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.faults import inject_failure_before
from tests.support.tables import make_df, write_feed_file, write_table

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("source", "landing", "target", "log")]


@pytest.fixture
def deliver(tmp_path):
    def write_delivery_file(delivered_on, file_name, *records):
        path = tmp_path / "source" / f"delivered_on={delivered_on}" / file_name
        write_feed_file(path, records)
        return path

    return write_delivery_file


def collect_patient_ids(df):
    return sorted(row.patient_id for row in df.collect())


def test_lands_files_under_original_or_custom_names(spark, deliver, tmp_path):
    landing_dir = str(tmp_path / "landing")
    deliver(JANUARY, "a.csv", {"patient_id": "old"})
    january_dir = deliver(
        JANUARY, "b.csv", {"patient_id": " kept ", "age": "sixty"}
    ).parent
    february_dir = deliver(FEBRUARY, "c.csv", {"patient_id": 'new, "quoted"'}).parent
    jobs.feed_land_job(spark, str(january_dir), landing_dir)
    landed_df = jobs.feed_land_job(
        spark, str(february_dir), landing_dir, ["c.csv"], landed_names=["a.csv"]
    )
    expected = [("a.csv", 'new, "quoted"', None), ("b.csv", " kept ", "sixty")]
    assert_same_rows(landed_df.select("file_name", "patient_id", "age"), expected)


def test_missing_or_malformed_file_leaves_landing_dir_unchanged(
    spark, deliver, tmp_path
):
    landing_dir = tmp_path / "landing"
    source_dir = deliver(JANUARY, "a.csv", {"patient_id": "old"}).parent
    jobs.feed_land_job(spark, str(source_dir), str(landing_dir))
    initial_files = sorted(landing_dir.rglob("part-*"))
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        jobs.feed_land_job(
            spark, str(source_dir), str(landing_dir), ["a.csv", "gone.csv"]
        )
    (source_dir / "a.csv").write_text("header\ntoo,short\n")
    with pytest.raises(Exception, match="wrong number of fields in a.csv"):
        jobs.feed_land_job(spark, str(source_dir), str(landing_dir))
    assert sorted(landing_dir.rglob("part-*")) == initial_files


def test_invalid_delivery_leaves_target_unchanged_until_fixed(spark, deliver, folders):
    typed_fields = {
        "age": " 64",
        "treatment_start": "3-FEB-2024",
        "avg_lines_treated": "2.25",
    }
    deliver(JANUARY, "a.csv", {"patient_id": "first", **typed_fields})
    deliver(FEBRUARY, "a.csv", {"patient_id": "second"})
    deliver(
        FEBRUARY, "b.csv", {"patient_id": "third", "treatment_start": "2024-02-30"}, {}
    )
    deliver(FEBRUARY, "c.csv")
    with pytest.raises(
        DeliveryLoadError, match="2024-02-01 failed: 1 unreadable.* b.csv"
    ):
        jobs.feed_refresh_job(spark, *folders)
    refresh = FeedRefresh(spark, *folders)
    target_df = refresh.target.read().select("patient_id", *typed_fields)
    assert collect_rows(target_df) == [("first", 64, date(2024, 2, 3), Decimal("2.3"))]
    initial_entries = collect_rows(refresh.log.read())

    deliver(FEBRUARY, "b.csv", {"patient_id": "third"})
    assert collect_patient_ids(jobs.feed_refresh_job(spark, *folders)) == [
        "second",
        "third",
    ]
    assert refresh.load_new() == []
    log_df = refresh.log.read()
    assert set(initial_entries) < set(collect_rows(log_df))
    entries_df = log_df.withColumn("error", log_df.error.isNotNull()).drop(
        "published_to", "load_time"
    )
    assert sorted(collect_rows(entries_df)) == [
        (1, JANUARY, "a.csv", 1, 0, "LOADED", False),
        (2, FEBRUARY, "a.csv", 1, 0, "FAILED", True),
        (3, FEBRUARY, "b.csv", 2, 1, "FAILED", True),
        (4, FEBRUARY, "c.csv", 0, 0, "FAILED", True),
        (5, FEBRUARY, "a.csv", 1, 0, "LOADED", False),
        (6, FEBRUARY, "b.csv", 1, 0, "LOADED", False),
        (7, FEBRUARY, "c.csv", 0, 0, "LOADED", False),
    ]


def read_log_rows(spark, folders):
    log_df = FeedRefresh(spark, *folders).log.read().orderBy("load_id")
    return collect_rows(
        log_df.select("delivered_on", "file_name", "row_count", "bad_rows", "status")
    )


def test_failures_are_logged_and_raised_without_blocking_later_deliveries(
    spark, deliver, folders
):
    with deliver(JANUARY, "a.csv", {"patient_id": "whole"}).open(
        "a", newline=""
    ) as malformed_file:
        malformed_file.write("too,short\r\n")
    source_dir = deliver(JANUARY, "b.csv", {"patient_id": "sound"}).parents[1]
    (source_dir / f"delivered_on={FEBRUARY}").mkdir()
    deliver(MARCH, "a.csv", {"patient_id": "half"})
    deliver(MARCH, "_b.csv", {"patient_id": "hidden"})
    deliver(APRIL, "a.csv", {"patient_id": "\uffff"}).with_name("_SUCCESS").touch()

    with pytest.raises(
        DeliveryLoadError, match="(?s)wrong number of fields.*no files.*rename _b.csv"
    ):
        jobs.feed_refresh_job(spark, *folders)
    assert collect_patient_ids(jobs.feed_refresh_job(spark, *folders)) == ["\uffff"]
    assert read_log_rows(spark, folders) == [
        (JANUARY, "a.csv", 2, 1, "FAILED"),
        (JANUARY, "b.csv", 1, 0, "FAILED"),
        (FEBRUARY, None, None, None, "FAILED"),
        (MARCH, "_b.csv", None, None, "FAILED"),
        (MARCH, "a.csv", None, None, "FAILED"),
        (APRIL, "a.csv", 1, 0, "LOADED"),
    ]


def test_logs_per_file_row_counts_for_large_delivery(spark, deliver, folders):
    row_counts = {
        f"{file_index:03}.csv": file_index % 3 + 1 for file_index in range(300)
    }
    for file_name, row_count in row_counts.items():
        deliver(JANUARY, file_name, *[{"patient_id": file_name}] * row_count)
    assert jobs.feed_refresh_job(spark, *folders).count() == 600
    assert read_log_rows(spark, folders) == [
        (JANUARY, *entry, 0, "LOADED") for entry in row_counts.items()
    ]


def test_catalog_table_load_logs_success_and_failure(spark, deliver, folders):
    deliver(JANUARY, "a.csv", {"patient_id": "one"})
    with pytest.raises(DeliveryLoadError, match="nowhere"):
        jobs.feed_refresh_job(spark, *folders, table="nowhere.refreshed")
    assert FeedRefresh(spark, *folders).target.version == 0
    jobs.feed_refresh_job(spark, *folders, table="refreshed")
    assert collect_patient_ids(spark.table("refreshed")) == ["one"]
    log_df = FeedRefresh(spark, *folders).log.read().select("status", "published_to")
    assert_same_rows(log_df, [("FAILED", None), ("LOADED", "refreshed")])


@pytest.mark.parametrize(
    "point", [(files, "publish_text"), (LoadLog, "append")], ids=["target", "log"]
)
def test_rerun_after_failure_produces_same_target(spark, deliver, folders, point):
    deliver(JANUARY, "a.csv", {"patient_id": "same"}, {"patient_id": "same"})
    with inject_failure_before(*point):
        jobs.feed_refresh_job(spark, *folders)
    assert collect_patient_ids(jobs.feed_refresh_job(spark, *folders)) == [
        "same",
        "same",
    ]


def test_publish_fails_before_first_successful_load(spark, deliver, folders):
    deliver(JANUARY, "a.csv", {"age": "old"})
    with pytest.raises(DeliveryLoadError):
        jobs.feed_refresh_job(spark, *folders)
    with pytest.raises(FileNotFoundError):
        jobs.feed_publish_job(spark, folders[2], "treatments")


def test_publish_is_idempotent(spark, deliver, folders):
    source_dir = deliver(JANUARY, "a.csv", {"patient_id": "one"}).parents[1]
    (source_dir / "note.txt").write_text("not a delivery")
    target_df = jobs.feed_refresh_job(spark, *folders)
    for _ in range(2):
        jobs.feed_publish_job(spark, folders[2], "treatments")
    assert_same_rows(spark.table("treatments"), target_df)


def test_provider_history_ignores_gaps_and_adds_version_for_reverted_profile(
    spark, tmp_path
):
    snapshots = [
        (JANUARY, "H", "x"),
        (FEBRUARY, "", "y"),
        (MARCH, "H", None),
        (APRIL, "H", "x"),
    ]
    records = [
        dict(zip(("delivered_on", "hcp_id", "location"), row, strict=True))
        for row in snapshots
    ]
    history = provider_history.open_history(spark, str(tmp_path))
    provider_history.merge_feed(history, make_df(spark, PATIENT_FEED, records))
    expected = [(JANUARY, MARCH, "x"), (MARCH, APRIL, None), (APRIL, None, "x")]
    assert_same_rows(
        history.read().select("valid_from", "valid_to", "location"), expected
    )


def test_preserves_delivery_dated_in_gregorian_cutover_gap(spark, tmp_path):
    gap_date = date(1582, 10, 10)
    write_table(
        tmp_path,
        PATIENT_FEED,
        [{"delivered_on": gap_date, "hcp_id": "H", "patient_id": "P"}],
    )
    history_df = jobs.feed_provider_history(spark, str(tmp_path))
    assert collect_rows(history_df.select("valid_from")) == [(gap_date,)]
    assert queries.feed_outcome_report(spark, str(tmp_path)).count() == 1


def test_provider_history_resumes_after_failure_and_ignores_replays(
    spark, awkward_dir, tmp_path
):
    with inject_failure_before(
        files, "publish_text", lambda _, folder, name, text: name.endswith("3.json")
    ):
        jobs.feed_provider_history(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        history_df = jobs.feed_provider_history(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(history_df, sql.PROVIDER_HISTORY, awkward_dir)
