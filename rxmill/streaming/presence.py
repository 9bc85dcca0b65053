"""Clocked-in head count per department, updated incrementally from a stream of punch events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.operators.firsts import ascending_nulls_last, first_per_key
from rxmill.plans.workforce.attendance import IN
from rxmill.sources.tables import EMPLOYEE, PUNCH_LOG, Table
from rxmill.streaming.ledger import IncrementalAggregator
from rxmill.streaming.runner import (
    open_bucketed_table,
    read_stream,
    run_stream,
    open_stream_table,
)

# Store the department with each punch so a retraction applies to the department that counted it.
LATEST_PUNCHES = Table(
    "latest_punches",
    {**PUNCH_LOG.columns, "department_id": "bigint"},
    key=("employee_id",),
)

HEAD_COUNTS = Table(
    "head_counts",
    {"department_id": "bigint", "employees_seen": "bigint", "inside_now": "bigint"},
    key=("department_id",),
)


def _get_latest_punches(punches: DataFrame) -> DataFrame:
    sort_order = [
        F.desc("punch_time"),
        F.desc("id"),
        *ascending_nulls_last(*punches.columns),
    ]
    return first_per_key(punches, ["employee_id"], sort_order)


def _to_head_count_rows(latest: DataFrame) -> DataFrame:
    is_clocked_in = F.col("status").eqNullSafe(IN).cast("int").alias("inside_now")
    return latest.select(
        "department_id", F.lit(1).alias("employees_seen"), is_clocked_in
    )


def follow_presence(
    spark: SparkSession,
    inbox_dir: str,
    data_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain a live count of clocked-in employees per department.

    An employee is clocked in if their latest timestamped punch is an IN, regardless of arrival
    order. Unknown employee IDs are counted under a null department.
    """
    aggregator = IncrementalAggregator(
        open_bucketed_table(spark, output_dir, LATEST_PUNCHES),
        open_stream_table(spark, output_dir, HEAD_COUNTS),
        _get_latest_punches,
        _to_head_count_rows,
    )

    def process_batch(punches: DataFrame, batch_id: int) -> None:
        employees = EMPLOYEE.read(spark, data_dir).selectExpr(
            "s_no AS employee_id", "department_id"
        )
        aggregator.post(
            _get_latest_punches(punches).join(employees, "employee_id", "left"),
            batch_id,
        )

    valid_punches = read_stream(spark, PUNCH_LOG, inbox_dir).dropna(
        subset=["employee_id", "punch_time"]
    )
    run_stream(valid_punches, output_dir, process_batch, every)
    return aggregator.totals.read()
