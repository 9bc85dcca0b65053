"""I/O tests: table definitions, CSV folders, versioned tables, warehouse layers and the catalog."""

import os
import random
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rxmill.operators.firsts import first_per_key
from rxmill.sources import catalog, files, scratch, versioned
from rxmill.sources.csv_files import CORRUPT_RECORD_COLUMN, CsvFolder
from rxmill.sources.inline import inline_table
from rxmill.sources.tables import EMPLOYEE, RAW_CLAIMS_RX, RAW_SALES, Table
from rxmill.sources.versioned import VersionedTable
from rxmill.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import inject_failure_before
from tests.support.tables import EDGE_CASE_STRINGS

NOTES = Table("notes", {"id": "int", "day": "date", "note": "string"}, key=("id",))
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FRIDAY = date(2024, 1, 5)


def make_notes_df(spark, *rows):
    return inline_table(spark, rows, NOTES.schema)


@pytest.fixture
def stored(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path / "a [1]"), NOTES, partition_by=F.col("day")
    )
    table.replace(
        make_notes_df(spark, (1, MONDAY, "a"), (2, TUESDAY, "b"), (None, None, "c"))
    )
    return table


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    df = RAW_SALES.conform(
        inline_table(spark, [("p", None)], "PATIENT_ID string, trx int")
    )
    assert df.columns == list(RAW_SALES.columns)
    assert collect_rows(df.select("patient_id", "trx", "nrx", "npi")) == [
        ("p", None, 0, None)
    ]
    with pytest.raises(ValueError, match="no column id"):
        RAW_SALES.conform(spark.range(1))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    file_names = ["plain.csv", "with space.csv", "_50%+[é]*{1}=a:b/c.csv", "007", ""]
    rows = [
        (text, text, name)
        for text in [*EDGE_CASE_STRINGS, "\uffff", None]
        for name in file_names
    ]
    folder = CsvFolder(spark, str(tmp_path / "a [1]"), ["first", "last"])
    folder.write(
        inline_table(spark, rows, "first string, last string, file_name string"),
        file_names,
    )
    assert folder.names() == sorted(file_names)
    assert_same_rows(folder.read().drop(CORRUPT_RECORD_COLUMN), rows)


def test_csv_round_trip_preserves_random_text(spark, tmp_path):
    # Fuzz with synthetic fields that mix delimiters, quotes, control characters and Unicode.
    rng, characters = random.Random(0), 'a ,""\\#\n\r\t\x00\x01\x1f\x85\u2028é😀'
    fields = [
        "".join(rng.choices(characters, k=rng.randrange(6))) for _ in range(40_000)
    ]
    rows = [
        (first, last, "f")
        for first, last in zip(fields[::2], fields[1::2], strict=True)
    ]
    folder = CsvFolder(spark, str(tmp_path), ["first", "last"])
    folder.write(
        inline_table(spark, rows, "first string, last string, file_name string"), ["f"]
    )
    assert_same_rows(folder.read().drop(CORRUPT_RECORD_COLUMN), rows)


def test_plain_csv_columns_are_read_by_position(spark, tmp_path):
    (tmp_path / "a+b 1%.csv").write_bytes(b"Other,Names\r\n1,2\r\nshort\r\n3,4,5\r\n")
    folder = CsvFolder(spark, str(tmp_path), ["x", "y"])
    expected = [("1", "2", None), ("short", None, "short"), ("3", "4", "3,4,5")]
    records_df = folder.read().withColumn(
        CORRUPT_RECORD_COLUMN, F.btrim(CORRUPT_RECORD_COLUMN, F.lit("\r\n"))
    )
    assert_same_rows(records_df, [(*row, "a+b 1%.csv") for row in expected])


def test_splittable_csv_is_read_in_multiple_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    lines = ["x,y", *(f'{number},"a,b"' for number in range(2000)), "1,2,3"]
    (tmp_path / "large.csv").write_text("\n".join(lines))
    records_df = CsvFolder(spark, str(tmp_path), ["x", "y"], splittable=True).read()
    valid_df = records_df.where(F.col(CORRUPT_RECORD_COLUMN).isNull())
    assert_same_rows(valid_df.select("x"), zip(map(str, range(2000))))
    assert len(set(collect_rows(records_df.select(F.spark_partition_id())))) > 10


def test_empty_csv_overwrites_existing_file(any_route, spark, tmp_path):
    folder = CsvFolder(spark, str(tmp_path), ["x"])
    schema = "x string, file_name string"
    folder.write(
        inline_table(spark, [("old", "a:1"), ("kept", "b")], schema), ["a:1", "b"]
    )
    folder.write(inline_table(spark, [], schema), ["a:1", "c"])
    assert folder.names() == ["a:1", "b", "c"]
    assert collect_rows(folder.read().drop(CORRUPT_RECORD_COLUMN)) == [("kept", "b")]
    folder.write(inline_table(spark, [("new", "b")], schema), ["b", "c"])
    assert collect_rows(folder.read().drop(CORRUPT_RECORD_COLUMN)) == [("new", "b")]


def test_csv_read_raises_on_unexpected_subdirectory(spark, tmp_path):
    (tmp_path / "more").mkdir()
    with pytest.raises(ValueError, match="more is not a CSV file"):
        CsvFolder(spark, str(tmp_path), ["x"]).read()


def test_upsert_rewrites_only_affected_partitions(spark, stored):
    snapshot_df = stored.read()
    stored.upsert(make_notes_df(spark, (None, None, "new"), (3, FRIDAY, "d")))
    expected = [
        (1, MONDAY, "a"),
        (2, TUESDAY, "b"),
        (None, None, "new"),
        (3, FRIDAY, "d"),
    ]
    assert_same_rows(stored.read(), expected)
    assert len(set(snapshot_df.inputFiles()) & set(stored.read().inputFiles())) == 2
    assert [Path(folder).name for folder in stored.superseded_folders()] == [
        "part=none"
    ]
    assert snapshot_df.count() == 3


def test_upsert_can_move_last_row_out_of_partition(spark, stored):
    updates_df = make_notes_df(spark, (1, FRIDAY, "moved"))
    stored.upsert(updates_df, displaced=stored.matching(updates_df))
    assert_same_rows(
        stored.read(), [(1, FRIDAY, "moved"), (2, TUESDAY, "b"), (None, None, "c")]
    )


def test_append_compacts_partition_only_above_folder_limit(spark, stored, monkeypatch):
    monkeypatch.setattr(versioned, "MOST_FOLDERS", 2)
    stored.append(make_notes_df(spark, (3, MONDAY, "d")))
    assert (stored.read().count(), stored.superseded_folders()) == (4, [])
    stored.append(make_notes_df(spark, (4, MONDAY, "e")))
    assert (stored.read().count(), len(stored.superseded_folders())) == (5, 2)


def newest_notes(rows):
    return first_per_key(rows, ["id"], [F.desc("day"), F.asc("note")])


def test_merge_rewrites_only_partitions_with_changed_rows(spark, stored):
    files_before = set(stored.read().inputFiles())
    stored.merge(
        make_notes_df(spark, (1, MONDAY, "a"), (2, MONDAY, "late")), newest_notes
    )
    assert (stored.version, set(stored.read().inputFiles())) == (1, files_before)
    stored.merge(
        make_notes_df(spark, (1, MONDAY, "a"), (2, FRIDAY, "new")), newest_notes
    )
    assert_same_rows(
        stored.read(), [(1, MONDAY, "a"), (2, FRIDAY, "new"), (None, None, "c")]
    )
    assert [Path(folder).name for folder in stored.superseded_folders()] == [
        f"part={TUESDAY}"
    ]


def test_merge_appends_new_keys_and_compacts_above_folder_limit(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(versioned, "MOST_FOLDERS", 2)
    stored.merge(make_notes_df(spark, (3, MONDAY, "d")), newest_notes)
    assert (stored.read().count(), stored.superseded_folders()) == (4, [])
    stored.merge(make_notes_df(spark, (4, MONDAY, "e")), newest_notes)
    assert (stored.read().count(), len(stored.superseded_folders())) == (5, 2)


@pytest.mark.parametrize("is_staged", [False, True])
def test_merge_handles_null_and_duplicate_keys(spark, stored, is_staged):
    batches = [
        [(3, MONDAY, "e"), (3, MONDAY, "d"), (3, MONDAY, "d"), (4, MONDAY, None)],
        [
            (None, FRIDAY, "new"),
            (None, MONDAY, "late"),
            (4, TUESDAY, None),
            (2, None, "late"),
        ],
        [],
    ]
    for batch in batches:
        stored.merge(
            scratch.stage(make_notes_df(spark, *batch)), newest_notes, is_staged
        )
    merged_rows = [(3, MONDAY, "d"), (4, TUESDAY, None), (None, FRIDAY, "new")]
    assert_same_rows(stored.read(), [(1, MONDAY, "a"), (2, TUESDAY, "b"), *merged_rows])
    assert stored.version == 3


@pytest.mark.parametrize("numbers", [[None, -44, 0, 999, 2024], []])
def test_iter_partitions_yields_one_dataframe_per_partition_in_order(spark, numbers):
    df = inline_table(spark, enumerate(numbers), "place int, number int")
    partitions = list(scratch.iter_partitions(scratch.stage(df, ["number"]), "number"))
    assert [collect_rows(partition) for partition in partitions] == [
        [(i,)] for i in range(len(numbers))
    ]
    assert all(len(partition.inputFiles()) == 1 for partition in partitions)


def test_merge_evaluates_batch_once(spark, stored):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda note: read_count.add(1) or note).asNondeterministic()
    stored.merge(
        make_notes_df(spark, (1, FRIDAY, "new")).where(counting_udf("note") != ""),
        newest_notes,
    )
    assert read_count.value == 1


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), NOTES).replace(
        make_notes_df(spark, (0, MONDAY, "earlier run"))
    )
    table = VersionedTable(spark, str(tmp_path), NOTES, kept_versions=2)
    for note_id in range(4):
        table.replace(make_notes_df(spark, (note_id, MONDAY, "a")))
    versions = sorted(
        int(version_dir.name[:10]) for version_dir in (tmp_path / "data").iterdir()
    )
    assert versions == [1, 4, 5]


def test_failure_before_commit_leaves_table_unchanged(spark, stored):
    with inject_failure_before(files, "publish_text"):
        stored.replace(make_notes_df(spark, (9, MONDAY, "lost")), batch="1")
    assert (stored.read().count(), stored.last_batch) == (3, None)
    assert stored.superseded_folders() == []
    stored.upsert(make_notes_df(spark), batch="2")
    assert (stored.read().count(), stored.last_batch) == (3, "2")


def test_marker_file_is_never_overwritten(spark, tmp_path):
    files.publish_text(spark, str(tmp_path), "marker", "première")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, str(tmp_path), "marker", "second")
    assert files.read_text(spark, str(tmp_path / "marker")) == "première"


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    staged_df = scratch.stage(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in staged_df.inputFiles()
    )


def test_scratch_path_falls_back_to_warehouse_without_checkpoint_dir(spark, tmp_path):
    mock_spark = Mock(_jvm=spark._jvm, _jsparkSession=spark._jsparkSession)
    mock_spark.conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    assert Path(scratch.scratch_path(mock_spark, "anything")).is_relative_to(tmp_path)


def test_scratch_results_are_removed_when_released_or_out_of_scope(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    staged_df = scratch.stage_result(spark, lambda: scratch.checkpoint(spark.range(3)))
    with scratch.scratch_scope(spark):
        assert scratch.checkpoint(scratch.stage(staged_df)).count() == 3
    assert staged_df.count() == 3
    scratch.release(staged_df, spark.range(1))
    assert set(checkpoint_dir.rglob("part-*")) <= files_before


def test_warehouse_tables_can_be_queried_from_sql(spark, tmp_path):
    warehouse = Warehouse(
        spark, os.path.relpath(tmp_path), catalog_prefix="spark_catalog.trial"
    )
    warehouse.create_layers("gold", "gold")
    warehouse.write("gold.numbers", spark.range(5))
    warehouse.write("gold.numbers", spark.range(2))
    with pytest.raises(AnalysisException):
        warehouse.write("gold.numbers", spark.range(9), replace=False)
    assert_same_rows(spark.table("trial_gold.numbers"), [(0,), (1,)])
    assert_same_rows(warehouse.read("gold.numbers"), [(0,), (1,)])


def test_catalog_tables_apply_column_defaults(spark):
    catalog.create_table(spark, "landed_sales", RAW_SALES)
    catalog.append_rows(
        inline_table(spark, [("p", None)], "npi string, trx int"), "landed_sales"
    )
    catalog.create_table(spark, "landed_sales", RAW_SALES)
    landed_df = spark.table("landed_sales").select("npi", "trx", "nrx")
    assert collect_rows(landed_df) == [("p", None, Decimal("0.00"))]

    catalog.create_table(spark, "landed_claims", RAW_CLAIMS_RX)
    catalog.append_rows(spark.range(1).toDF("claim_id"), "landed_claims")
    assert spark.table("landed_claims").first().created_at is not None


def test_failed_refresh_preserves_catalog_table(spark):
    catalog.create_table(spark, "staff", EMPLOYEE)
    employees_df = inline_table(
        spark, [(1, "Ann", 7, 100)], "a int, b string, c int, d int"
    )
    catalog.append_rows(employees_df, "staff", by_position=True)
    updated_df = spark.table("staff").withColumn("salary", F.col("salary") + 1)
    with pytest.raises(PySparkException):
        catalog.refresh_table(
            updated_df.where(F.assert_true(F.col("s_no") > 1).isNull()), "staff"
        )
    catalog.refresh_table(updated_df, "staff")
    assert collect_rows(spark.table("staff")) == [(1, "Ann", 7, 101)]


def test_jdbc_refresh_truncates_table_instead_of_dropping_it(spark, monkeypatch):
    mock_jdbc, options = Mock(), {}
    monkeypatch.setattr(DataFrameWriter, "jdbc", mock_jdbc)
    monkeypatch.setattr(
        DataFrameWriter,
        "option",
        lambda self, *key_value: options.update([key_value]) or self,
    )
    # The JDBC URL and user are dummy values.
    catalog.refresh_jdbc_table(
        spark.range(2), "jdbc:example", "staff", {"user": "nobody"}
    )
    mock_jdbc.assert_called_once_with(
        "jdbc:example", "staff", mode="overwrite", properties={"user": "nobody"}
    )
    assert options == {"truncate": True}
