"""Office attendance and occupancy metrics derived from badge punches.

A shared badge can heavily skew the log, so no step sorts all of one badge's punches in a single
task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.functions.dates import whole_hours_between
from rxmill.operators.firsts import ascending_nulls_last, first_per_key
from rxmill.operators.ordered import with_next_row, with_running_total
from rxmill.sources.scratch import checkpoint

IN = "IN"
OUT = "OUT"


def get_clocked_in_employees(punches: DataFrame) -> DataFrame:
    """Return the employees whose latest punch, across all statuses, is an IN."""
    latest_punches = first_per_key(
        punches, ["employee_id"], [F.desc_nulls_last("punch_time"), F.desc("id")]
    )
    return latest_punches.where(F.col("status") == IN).select(
        "employee_id", "punch_time", "status"
    )


def _with_next_punch(punches: DataFrame) -> DataFrame:
    order_by = ascending_nulls_last("punch_time", "id")
    return with_next_row(
        punches, ["employee_id"], order_by, ["id", "status", "punch_time"]
    )


def build_visits(punches: DataFrame) -> DataFrame:
    """Pair consecutive IN and OUT punches into visits with ``arrived`` and ``left`` timestamps.

    Duplicate punches sort together and only the last IN pairs with the OUT, so they add no visits.
    """
    return (
        _with_next_punch(punches)
        .where((F.col("status") == IN) & (F.col("next.status") == OUT))
        .select(
            "employee_id",
            F.col("punch_time").alias("arrived"),
            F.col("next.punch_time").alias("left"),
        )
    )


def visit_hours(punches: DataFrame) -> DataFrame:
    """Return each visit's duration in whole hours, or null if either timestamp is null."""
    hours = whole_hours_between("arrived", "left")
    return build_visits(punches).select(
        "employee_id", hours.alias("time_spend_in_office")
    )


def total_hours(punches: DataFrame) -> DataFrame:
    """Sum `visit_hours` per employee."""
    total = F.sum("time_spend_in_office").alias("total_hours")
    return visit_hours(punches).groupBy("employee_id").agg(total)


def find_missed_punches(punches: DataFrame, double_tap_seconds: int) -> DataFrame:
    """Find employees with consecutive punches of the same status, whose hours are unreliable.

    A repeat within ``double_tap_seconds`` is a double tap. Otherwise the opposite punch is missing.
    """
    status = F.col("status")
    valid_punches = punches.dropna(subset=["employee_id", "punch_time"]).where(
        status.isin(IN, OUT)
    )
    time_gap = F.col("next.punch_time") - F.col("punch_time")
    is_double_tap = time_gap <= F.make_dt_interval(secs=F.lit(double_tap_seconds))
    return (
        _with_next_punch(valid_punches)
        .where((F.col("next.status") == status) & (F.col("next.id") != F.col("id")))
        .groupBy("employee_id")
        .agg(
            F.count_if(~is_double_tap & (status == OUT)).alias("missed_ins"),
            F.count_if(~is_double_tap & (status == IN)).alias("missed_outs"),
            F.count_if(is_double_tap).alias("double_taps"),
        )
    )


def daily_peak_occupancy(punches: DataFrame) -> DataFrame:
    """Return each day's peak occupancy and the time it was first reached.

    Occupancy is a running total of arrivals (+1) and departures (-1). A zero-delta event at every
    midnight carries overnight occupancy into the new day.
    """
    event_time = F.col("moment")
    deltas = checkpoint(
        build_visits(punches)
        .where(F.col("arrived") < F.col("left"))
        .select(
            F.stack(F.lit(2), "arrived", F.lit(1), "left", F.lit(-1)).alias(
                "moment", "change"
            )
        )
        .groupBy(event_time)
        .agg(F.sum("change").alias("change"))
    )
    date_range = deltas.agg(
        F.sequence(
            F.min(event_time).cast("date"), F.max(event_time).cast("date")
        ).alias("all")
    )
    midnight_events = date_range.select(F.explode("all").alias("day")).select(
        F.col("day").cast("timestamp_ntz").alias("moment"), F.lit(0).alias("change")
    )
    events = (
        deltas.unionByName(midnight_events)
        .groupBy(event_time)
        .agg(F.sum("change").alias("change"))
    )
    occupancy_df = with_running_total(
        events, [], [event_time], F.col("change"), "inside"
    )
    occupied_df = occupancy_df.where(F.col("inside") > 0).withColumn(
        "day", event_time.cast("date")
    )
    return first_per_key(occupied_df, ["day"], [F.desc("inside"), event_time]).select(
        "day",
        F.dayname("day").alias("weekday"),
        F.col("inside").alias("peak_inside"),
        event_time.alias("peak_time"),
    )
