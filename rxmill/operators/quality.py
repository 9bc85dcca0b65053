"""Data quality checks. Each returns its findings without raising or dropping input rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.functions.numbers import rounded_percent


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false instead of null."""
    return F.coalesce(reduce(or_, conditions, F.lit(False)), F.lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def profile_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and percentage of all nulls for each column that contains nulls."""
    null_counts_df = df.agg(
        *(F.count_if(F.col(name).isNull()).alias(name) for name in columns)
    )
    return (
        null_counts_df.withColumn("_all", sum(F.col(name) for name in columns))
        .unpivot("_all", list(columns), "field", "null_count")
        .where(F.col("null_count") > 0)
        .withColumn("pct_null", rounded_percent("null_count", "_all", 2).cast("double"))
        .drop("_all")
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return duplicate keys, with their row counts in ``count_col``."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias(count_col)).where(F.col(count_col) > 1)
    )


def find_negative_rows(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return rows with at least one negative measure."""
    return df.where(reduce(or_, (F.col(name) < 0 for name in measures)))


def find_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of the given columns."""
    return df.where(reduce(or_, (F.col(name).isNull() for name in columns)))


def find_small_groups(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Return groups with fewer than ``min_rows`` rows, with their row counts in ``records``."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("records"))
        .where(F.col("records") < min_rows)
    )


def count_findings(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Return the number of findings per named check, including checks with none."""
    return union_all(
        df.agg(F.lit(name).alias("check_name"), F.count("*").alias("findings"))
        for name, df in findings.items()
    )
