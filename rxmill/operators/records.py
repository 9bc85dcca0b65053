"""Parse raw string records into typed rows using a table's declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.functions.parsing import is_unparseable, parse_field
from rxmill.operators.quality import any_of
from rxmill.sources.csv_files import CORRUPT_RECORD_COLUMN
from rxmill.sources.tables import Table


def _build_field_parsers(table: Table) -> dict[str, Column]:
    non_string_cols = {
        name: dtype for name, dtype in table.columns.items() if dtype != "string"
    }
    return {name: parse_field(name, dtype) for name, dtype in non_string_cols.items()}


def parse_records(df: DataFrame, table: Table) -> DataFrame:
    """Add the parsed row as a ``typed`` struct and flag malformed CSV records with ``is_bad``.

    A record is malformed if it has the wrong number of fields or an unparseable value.
    Unparseable values become null.
    """
    typed_row = F.struct(
        *(parse_field(name, dtype).alias(name) for name, dtype in table.columns.items())
    )
    parse_errors = [
        is_unparseable(name, F.col(f"typed.{name}"))
        for name in _build_field_parsers(table)
    ]
    is_bad = any_of([F.col(CORRUPT_RECORD_COLUMN).isNotNull(), *parse_errors])
    return df.withColumn("typed", typed_row).withColumn("is_bad", is_bad)


def find_unparseable_values(
    df: DataFrame, table: Table, *context_cols: Column | str
) -> DataFrame:
    """Return one row per unparseable value, with ``context_cols``, ``field`` and ``raw_value``."""
    parse_errors = [
        F.when(
            is_unparseable(name, parsed),
            F.struct(F.lit(name).alias("field"), F.col(name).alias("raw_value")),
        )
        for name, parsed in _build_field_parsers(table).items()
    ]
    return df.select(*context_cols, F.inline(F.array(parse_errors))).where(
        F.col("field").isNotNull()
    )
