"""Streaming tests: late data, duplicate records and recovery from mid-batch failures."""

import os
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rxmill.sources import files, tables
from rxmill.sources.versioned import VersionedTable
from rxmill.streaming.claims import follow_drug_revenue
from rxmill.streaming.feed import FeedArchive, stream_feed_files
from rxmill.streaming.oncology import follow_switch_alerts, stream_weekly_volume
from rxmill.streaming.presence import follow_presence
from rxmill.streaming.sales import stream_monthly_sales
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import inject_failure_after, inject_failure_before
from tests.support.tables import write_feed_file, write_records, write_table


@pytest.fixture
def arrive(tmp_path):
    file_ids = count()
    return lambda table, *records: write_records(
        tmp_path / "inbox" / f"{next(file_ids)}.parquet", table, records
    )


@pytest.fixture
def folders(tmp_path):
    """Write the master tables and return the input, master data and output directories."""
    masters_dir = tmp_path / "masters"
    drugs = [
        {"drug_code": code, "drug_name": code.lower(), "active_flag": 1}
        for code in "AB"
    ]
    write_table(masters_dir, tables.DRUG_MASTER, drugs)
    drug_names = ("Quelvatra", "Dorzumel", "Hexbriva")
    write_table(
        masters_dir,
        tables.DRUG_MDM,
        [{"drug_name": n, "ndc_code": n[0]} for n in drug_names],
    )
    write_table(
        masters_dir, tables.EMPLOYEE, [{"s_no": n, "department_id": 10} for n in (1, 2)]
    )
    return [str(tmp_path / name) for name in ("inbox", "masters", "output")]


def match_table_write(table):
    return lambda _, folder, name, text: f"/{table}/" in folder


def make_claim(claim_id, month, drug_code, price, status="PAID"):
    claim = {
        "claim_id": claim_id,
        "claim_date": date(2024, month, 1),
        "payment_status": status,
    }
    return claim | {"drug_code": drug_code, "quantity": 2, "price": price}


def make_fill(claim_id, patient_id, drug_ndc, fill_date):
    ids = {"claim_id": claim_id, "patient_id": patient_id, "provider_id": 1}
    return ids | {"drug_ndc": drug_ndc, "fill_date": fill_date, "quantity": 1}


def make_punch(punch_id, employee_id, hour, status):
    punch_time = datetime(2024, 3, 4, hour) if hour else None
    return {
        "id": punch_id,
        "employee_id": employee_id,
        "punch_time": punch_time,
        "status": status,
    }


def test_resubmission_retracts_previous_claim_once_despite_batch_replay(
    spark, arrive, folders
):
    arrive(
        tables.RAW_CLAIMS,
        make_claim("1", 2, "A", 10),
        make_claim(None, 2, "A", 5),
        make_claim("3", 2, "?", 1),
    )
    assert collect_rows(follow_drug_revenue(spark, *folders)) == [("a", 2, 30)]

    arrive(
        tables.RAW_CLAIMS, make_claim("1", 9, "B", None), make_claim(None, 1, "B", 99)
    )
    with inject_failure_before(
        files, "publish_text", match_table_write("latest_claims")
    ):
        follow_drug_revenue(spark, *folders)
    with inject_failure_after(VersionedTable, "append"):
        follow_drug_revenue(spark, *folders)
    assert_same_rows(
        follow_drug_revenue(spark, *folders), [("a", 1, 10), ("b", 1, None)]
    )

    arrive(tables.RAW_CLAIMS, make_claim(None, 3, "A", 5, "REJECTED"))
    assert collect_rows(follow_drug_revenue(spark, *folders)) == [("b", 1, None)]


def test_redelivered_claims_are_deduplicated_in_weeks_spanning_year_end(
    spark, arrive, folders
):
    sunday = date(2023, 12, 31)
    saturday = date(2024, 1, 6)
    next_sunday = date(2024, 1, 7)
    arrive(
        tables.RAW_CLAIMS_RX,
        make_fill(1, 1, "Q", sunday),
        make_fill(2, 1, "Q", saturday),
    )
    with inject_failure_before(files, "publish_text", match_table_write("counts")):
        stream_weekly_volume(spark, *folders)
    assert collect_rows(stream_weekly_volume(spark, *folders)) == [
        (sunday, "Quelvatra", 2, 1)
    ]

    arrive(
        tables.RAW_CLAIMS_RX,
        make_fill(1, 1, "Q", sunday),
        make_fill(2, 1, "Q", next_sunday),
    )
    expected = [(sunday, "Quelvatra", 2, 1), (next_sunday, "Quelvatra", 1, 1)]
    assert_same_rows(stream_weekly_volume(spark, *folders), expected)


def test_late_fills_create_and_update_switch_alert(spark, arrive, folders):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    arrive(
        tables.RAW_CLAIMS_RX,
        make_fill(1, 7, "Q", february),
        make_fill(2, 7, "Q", march),
    )
    assert collect_rows(follow_switch_alerts(spark, *folders)) == []
    arrive(
        tables.RAW_CLAIMS_RX,
        make_fill(3, 7, "H", february),
        make_fill(4, 7, "D", february),
    )
    assert collect_rows(follow_switch_alerts(spark, *folders)) == [
        (7, "Dorzumel", february, march)
    ]
    arrive(tables.RAW_CLAIMS_RX, make_fill(5, 7, "H", january))
    assert collect_rows(follow_switch_alerts(spark, *folders)) == [
        (7, "Hexbriva", january, february)
    ]


def test_late_sales_update_monthly_totals_exactly_once(spark, arrive, folders):
    input_dir, _, output_dir = folders
    sale = {"drug_name": "a", "txn_date": date(2020, 5, 9), "trx": Decimal(1)}
    arrive(tables.RAW_SALES, sale, sale | {"txn_date": None})
    stream_monthly_sales(spark, input_dir, output_dir)
    arrive(tables.RAW_SALES, sale | {"drug_name": " A "})
    with inject_failure_after(VersionedTable, "upsert"):
        stream_monthly_sales(spark, input_dir, output_dir, every="1 second")
    totals_df = stream_monthly_sales(spark, input_dir, output_dir).select(
        "month", "total_trx", "total_nrx"
    )
    assert_same_rows(totals_df, [(date(2020, 5, 1), 2, None), (None, 1, None)])


def test_new_file_with_old_modification_time_is_processed(spark, arrive, folders):
    input_dir, _, output_dir = folders
    arrive(tables.RAW_SALES, {"trx": Decimal(1)})
    stream_monthly_sales(spark, input_dir, output_dir)
    arrive(tables.RAW_SALES, {"trx": Decimal(2)})
    os.utime(f"{input_dir}/1.parquet", (1, 1))
    assert collect_rows(
        stream_monthly_sales(spark, input_dir, output_dir).select("total_trx")
    ) == [(3,)]


def test_out_of_order_punch_does_not_overwrite_latest_status(spark, arrive, folders):
    arrive(
        tables.PUNCH_LOG,
        make_punch(5, 1, 9, "IN"),
        make_punch(6, 2, 9, "IN"),
        make_punch(7, 99, 9, "in"),
    )
    assert_same_rows(follow_presence(spark, *folders), [(10, 2, 2), (None, 1, 0)])
    arrive(
        tables.PUNCH_LOG,
        make_punch(8, 1, 8, "OUT"),
        make_punch(9, 1, None, "OUT"),
        make_punch(10, 2, 9, None),
    )
    with inject_failure_before(files, "publish_text", match_table_write("head_counts")):
        follow_presence(spark, *folders)
    assert_same_rows(follow_presence(spark, *folders), [(10, 2, 1), (None, 1, 0)])


def count_stored_rows(table_dir):
    return sum(
        pq.read_metadata(path).num_rows for path in Path(table_dir).rglob("*.parquet")
    )


def make_drug_switch_fills(patient_id, month):
    return [
        make_fill(1, patient_id, "D", date(2024, 1, 1)),
        make_fill(2, patient_id, "Q", date(2024, month, 1)),
    ]


@pytest.mark.parametrize(
    ("follow", "source", "table", "rows_of_key"),
    [
        (
            follow_drug_revenue,
            tables.RAW_CLAIMS,
            "latest_claims",
            lambda key, version: [make_claim(str(key), version, "A", 1)],
        ),
        (
            follow_presence,
            tables.PUNCH_LOG,
            "latest_punches",
            lambda key, version: [make_punch(key, key, version, "IN")],
        ),
        (
            follow_switch_alerts,
            tables.RAW_CLAIMS_RX,
            "switch_alerts",
            lambda key, version: make_drug_switch_fills(key, 9 - version),
        ),
    ],
    ids=["revenue", "presence", "alerts"],
)
def test_batch_writes_only_changed_rows(
    spark, arrive, folders, follow, source, table, rows_of_key
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    initial_rows = [row for key in range(100) for row in rows_of_key(key, 1)]
    for batch, expected_total in (
        (initial_rows, 100),
        (initial_rows, 100),
        (rows_of_key(7, 2), 101),
    ):
        arrive(source, *batch)
        follow(spark, *folders)
        assert count_stored_rows(f"{folders[2]}/{table}") == expected_total
    assert set(checkpoint_dir.rglob("part-*")) <= files_before


def test_each_feed_file_is_archived_once(spark, tmp_path, folders):
    input_dir, _, output_dir = folders
    # The non-numeric age is deliberately invalid test data.
    records = [{"patient_id": "a", "age": " 7"}, {"patient_id": "b", "age": " seven "}]
    write_feed_file(tmp_path / "inbox/delivered_on=2024-01-01/site 1.csv", records)
    with inject_failure_after(FeedArchive, "append"):
        stream_feed_files(spark, input_dir, output_dir)
    write_feed_file(tmp_path / "inbox/delivered_on=2024-02-01/site 1.csv", records[:1])
    os.utime(tmp_path / "inbox/delivered_on=2024-02-01/site 1.csv", (1, 1))

    history_df = stream_feed_files(spark, input_dir, output_dir).select(
        "age", "file_name", "delivered_on"
    )
    assert_same_rows(
        history_df, [(7, "site 1.csv", date(2024, month, 1)) for month in (1, 2)]
    )
    quarantine_df = FeedArchive(spark, output_dir).quarantine()
    assert collect_rows(quarantine_df.select("patient_id", "age")) == [("b", " seven ")]
