"""Writers for externally managed tables in a Spark catalog or a JDBC warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rxmill.sources.scratch import stage
from rxmill.sources.tables import Table


def create_table(spark: SparkSession, table_name: str, table: Table) -> None:
    """Create an empty catalog table with the declared types and defaults, unless it exists."""
    columns_ddl = ", ".join(
        (
            f"{column} {data_type} DEFAULT {table.defaults[column]}"
            if column in table.defaults
            else f"{column} {data_type}"
        )
        for column, data_type in table.columns.items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({columns_ddl}) USING parquet",
        [table_name],
    )


def append_rows(df: DataFrame, table_name: str, by_position: bool = False) -> None:
    """Append rows to a catalog table. When matching by name, missing columns get their defaults."""
    if by_position:
        df.write.insertInto(table_name)
    else:
        df.sparkSession.sql(
            "INSERT INTO IDENTIFIER(?) BY NAME TABLE {rows}", [table_name], rows=df
        )


def refresh_table(df: DataFrame, table_name: str) -> None:
    """Overwrite a catalog table's data, matching columns by position and keeping its definition.

    The data is fully staged first, so a failure while computing it leaves the table unchanged.
    """
    stage(df).write.insertInto(table_name, overwrite=True)


def refresh_jdbc_table(
    df: DataFrame, url: str, table_name: str, options: Mapping[str, str] | None = None
) -> None:
    """Truncate a JDBC table and reload it in parallel, staging the data as in `refresh_table`.

    Args:
        options: Additional options for Spark's JDBC data source, such as credentials.
    """
    writer = stage(df).write.option("truncate", True)
    writer.jdbc(url, table_name, mode="overwrite", properties=dict(options or {}))
