"""A warehouse of Parquet tables, organized into layers under one root folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rxmill.session import run_concurrently
from rxmill.sources import files
from rxmill.sources.scratch import scratch_path


class Warehouse:
    """Tables named ``layer.table``, each stored in ``<root>/<layer>/<table>``.

    Args:
        root: Any folder Spark can write to. Defaults to scratch space, which is deleted on
            application exit.
        catalog_prefix: If set, every table is also registered in the session's catalog as
            ``<prefix>_<layer>.<table>``, for use from SQL. May include a catalog: ``lake.claims``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        catalog_prefix: str | None = None,
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root or scratch_path(spark, "warehouse"))
        self.catalog_prefix = catalog_prefix

    def path(self, name: str) -> str:
        """Return the path of a layer or table."""
        return f"{self.root}/{name.replace('.', '/')}"

    def create_layers(self, *layers: str) -> None:
        """Create the given layers if they do not exist."""
        for layer in layers:
            files.make_folder(self.spark, self.path(layer))
            if self.catalog_prefix:
                schema = f"{self.catalog_prefix}_{layer}"
                self.spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)", [schema])

    def read(self, name: str) -> DataFrame:
        """Read a table written by this run or an earlier one."""
        return self.spark.read.parquet(files.literal(self.path(name)))

    def write(self, name: str, df: DataFrame, replace: bool = True) -> DataFrame:
        """Write a table and read it back. Fail if it exists and ``replace`` is false."""
        writer = df.write.format("parquet").mode(
            "overwrite" if replace else "errorifexists"
        )
        writer = writer.option("path", self.path(name))
        if self.catalog_prefix:
            writer.saveAsTable(f"{self.catalog_prefix}_{name}")
        else:
            writer.save()
        return files.read_parquet(self.spark, df.schema, self.path(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write tables concurrently with `write`. They must not depend on each other."""
        written_dfs = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), list(tables)
        )
        return dict(zip(tables, written_dfs, strict=True))
