"""Date-partitioned, sorted storage layout for partition pruning and data skipping."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.functions.dates import month_start
from rxmill.operators.firsts import ascending_nulls_last
from rxmill.operators.skew import range_partition_evenly
from rxmill.sources import files
from rxmill.sources.tables import Table


class MonthlyLayout:
    """A table partitioned by month of ``date_column``, with files sorted by date and ``then_by``.

    Date filters prune whole partitions, and Parquet statistics skip most of the remaining pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        date_column: str,
        then_by: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.table = table
        self.date_column = date_column
        self.then_by = then_by

    def write(self, df: DataFrame) -> None:
        """Overwrite the table, splitting skewed months or days across several tasks and files."""
        sort_order = [
            F.asc("month"),
            *ascending_nulls_last(self.date_column, *self.then_by),
        ]
        (
            range_partition_evenly(
                df.withColumn("month", month_start(self.date_column)), *sort_order
            )
            .sortWithinPartitions(*sort_order)
            .write.option("partitionOverwriteMode", "static")
            .partitionBy("month")
            .parquet(self.path, mode="overwrite")
        )

    def read(self) -> DataFrame:
        """Return all rows with their ``month``, which is null when the date is null."""
        return files.read_parquet(
            self.spark, f"{self.table.schema}, month date", self.path
        )

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the rows in an inclusive date range, scanning only the matching partitions."""
        partition_filter = F.col("month").between(start_date.replace(day=1), end_date)
        return self.read().where(
            partition_filter & F.col(self.date_column).between(start_date, end_date)
        )
