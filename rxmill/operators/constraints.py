"""Validation of a table's unique key, not-null and maximum length constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.operators.quality import any_of, union_all
from rxmill.sources.tables import Table


def _null_checks(table: Table) -> dict[str, Column]:
    return {name: F.col(name).isNull() for name in table.required}


def _length_checks(table: Table) -> dict[str, Column]:
    return {name: F.length(name) > limit for name, limit in table.max_lengths.items()}


def has_missing_required(table: Table) -> Column:
    """Return a predicate that is true if any required column is null."""
    return any_of(_null_checks(table).values())


def exceeds_max_length(table: Table) -> Column:
    """Return a predicate that is true if any string column exceeds its character limit."""
    return any_of(_length_checks(table).values())


def _violation_struct(rule: str, column: str, violations: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        violations.alias("violations"),
    )


def count_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per declared rule with its count of ``violations``, even if zero.

    ``unique`` counts duplicates beyond the first row per key, ignoring keys that contain a null.
    It is aggregated separately from the other rules so that only the key columns are shuffled.
    """
    row_rules = [
        _violation_struct(rule, column, F.count_if(is_violation))
        for rule, checks in (
            ("not_null", _null_checks(table)),
            ("max_length", _length_checks(table)),
        )
        for column, is_violation in checks.items()
    ]
    counts = [df.agg(F.array(*row_rules).alias("found"))] if row_rules else []
    if table.key:
        key_counts = df.dropna(subset=table.key).groupBy(*table.key).count()
        duplicate_count = F.coalesce(F.sum(F.col("count") - 1), F.lit(0))
        unique_rule = _violation_struct("unique", ",".join(table.key), duplicate_count)
        counts.append(key_counts.agg(F.array(unique_rule).alias("found")))
    return union_all(counts).select(
        F.lit(table.name).alias("table_name"), F.inline("found")
    )
