"""Utilities for locating, reading and landing feed deliveries.

A feed directory has one ``delivered_on=<yyyy-MM-dd>`` subdirectory of CSV files per delivery.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.functions.text import empty_to_null
from rxmill.sources import files
from rxmill.sources.csv_files import CORRUPT_RECORD_COLUMN, CsvFolder
from rxmill.sources.inline import inline_table
from rxmill.sources.tables import TREATMENTS

_DELIVERY_PREFIX = "delivered_on="


def feed_folder(spark: SparkSession, path: str) -> CsvFolder:
    """Return a `CsvFolder` for the feed files at ``path``."""
    return CsvFolder(spark, path, list(TREATMENTS.columns))


def delivery_folder(spark: SparkSession, root: str, delivered_on: date) -> CsvFolder:
    """Return the `CsvFolder` for the given delivery date."""
    return feed_folder(spark, f"{root}/{_DELIVERY_PREFIX}{delivered_on}")


def list_deliveries(spark: SparkSession, root: str) -> list[date]:
    """List the delivery dates in a feed directory, oldest first, ignoring other entries."""
    return sorted(
        date.fromisoformat(entry.name.removeprefix(_DELIVERY_PREFIX))
        for entry in files.list_folder(spark, root)
        if entry.name.startswith(_DELIVERY_PREFIX)
    )


def extract_delivery_date(path_col: str) -> Column:
    """Extract the delivery date from a file path column; null if not under a delivery directory."""
    return F.regexp_extract(path_col, f".*/{_DELIVERY_PREFIX}([^/]+)/", 1).try_cast(
        "date"
    )


def collect_delivery_dates(feed_df: DataFrame) -> list[date]:
    """Collect the distinct delivery dates from feed records, oldest first."""
    return feed_df.agg(F.sort_array(F.collect_set("delivered_on"))).first()[0]


def blank_as_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null, since senders treat empty and missing fields the same."""
    return df.withColumns({name: empty_to_null(name) for name in TREATMENTS.columns})


def land_files(
    source: CsvFolder, landing: CsvFolder, name_mapping: Mapping[str, str] | None = None
) -> None:
    """Copy files into the landing directory, overwriting existing files with the same name.

    Fields are not cast or modified. A missing file or a record with the wrong number of fields
    raises an error and leaves the landing directory unchanged.

    Args:
        name_mapping: Source file names mapped to their landed names. Defaults to all files, with
            their original names.
    """
    if name_mapping is None:
        name_mapping = {name: name for name in source.names()}
    if len(set(name_mapping.values())) < len(name_mapping):
        raise ValueError("two files cannot land under the same name")
    records_df = source.read(name_mapping)
    if any(name != landed_name for name, landed_name in name_mapping.items()):
        renames_df = inline_table(
            source.spark, name_mapping.items(), "file_name string, landed_name string"
        )
        records_df = records_df.join(renames_df, "file_name").withColumn(
            "file_name", F.col("landed_name")
        )
    error_message = F.concat(
        F.lit("a record has the wrong number of fields in "), "file_name"
    )
    is_well_formed = F.assert_true(
        F.col(CORRUPT_RECORD_COLUMN).isNull(), error_message
    ).isNull()
    landing.write(records_df.where(is_well_formed), name_mapping.values())
