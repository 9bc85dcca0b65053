"""Incrementally update the monthly sales fact table from a stream of raw sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.plans.sales.layers import clean_sales, build_monthly_fact
from rxmill.sources.tables import RAW_SALES, Table
from rxmill.streaming.runner import (
    upsert_streaming_aggregate,
    read_stream,
    open_stream_table,
)

MONTHLY_SALES = Table(
    "monthly_sales",
    {
        "month": "date",
        "drug_name": "string",
        "region": "string",
        "total_trx": "decimal(20,2)",
        "total_nrx": "decimal(20,2)",
        "total_cbnrx": "decimal(20,2)",
        "total_sales": "decimal(22,2)",
    },
    key=("month", "drug_name", "region"),
)


def stream_monthly_sales(
    spark: SparkSession, inbox_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Clean incoming sales and upsert monthly totals, restating months with late-arriving rows."""
    table = open_stream_table(spark, output_dir, MONTHLY_SALES, F.year("month"))
    totals_df = build_monthly_fact(
        clean_sales(read_stream(spark, RAW_SALES, inbox_dir))
    )
    return upsert_streaming_aggregate(table, totals_df, output_dir, every)
