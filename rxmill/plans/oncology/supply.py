"""Days-supply metrics: adherence, treatment episodes, concurrent drugs and active patients."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions.dates import epoch_day, month_start
from rxmill.functions.numbers import ratio
from rxmill.operators.intervals import (
    merge_intervals,
    find_overlaps,
    shift_overlapping_intervals,
)
from rxmill.operators.trends import (
    cumulative_sum,
    time_series_window,
    share_of_group_total,
)
from rxmill.plans.oncology.layers import THERAPY_KEY
from rxmill.sources.scratch import checkpoint


def _supply_intervals(fills: DataFrame) -> DataFrame:
    start = epoch_day("fill_date")
    stop = start + F.col("days_supply")
    valid_fills = fills.where(F.col("days_supply") > 0)
    return valid_fills.select(*THERAPY_KEY, start.alias("start"), stop.alias("stop"))


def _daily_supply(fills: DataFrame) -> DataFrame:
    """Keep the longest supply per therapy and fill date to bound the row count per patient."""
    return (
        _supply_intervals(fills)
        .groupBy(*THERAPY_KEY, "start")
        .agg(F.max("stop").alias("stop"))
    )


def _merge_supply_intervals(fills: DataFrame, max_gap_days: int = 0) -> DataFrame:
    """Merge intervals per therapy, partitioned by patient to compare drugs without a shuffle."""
    return merge_intervals(
        _daily_supply(fills).repartition("patient_id"), THERAPY_KEY, max_gap_days
    )


def compute_days_covered(
    fills: DataFrame, period_days: int, adherent_percent: int
) -> DataFrame:
    """Compute the proportion of days covered (PDC) over each therapy's first ``period_days``.

    Early refills are carried forward until the previous supply runs out. The period is truncated
    at the last fill date in the data, since later days are unobserved.
    """
    observation_stop = _supply_intervals(fills).agg(F.max("start") + 1).scalar()
    index_day = F.min("start").over(Window.partitionBy(*THERAPY_KEY))
    days_in_period = F.greatest(
        F.least("stop", "period_stop") - F.col("start"), F.lit(0)
    )
    covered_days = F.col("covered_days")
    period_length = F.col("period_days")
    return (
        shift_overlapping_intervals(_daily_supply(fills), THERAPY_KEY)
        .withColumn("period_stop", F.least(index_day + period_days, observation_stop))
        .groupBy(THERAPY_KEY)
        .agg(
            F.date_from_unix_date(F.min("start")).alias("index_date"),
            (F.min("period_stop") - F.min("start")).cast("int").alias("period_days"),
            F.sum(days_in_period).cast("int").alias("covered_days"),
        )
        .withColumn("pdc", ratio(covered_days, period_length))
        .withColumn("adherent", covered_days * 100 >= period_length * adherent_percent)
    )


def build_episodes(fills: DataFrame, max_gap_days: int) -> DataFrame:
    """Split each therapy into episodes at supply gaps longer than ``max_gap_days``."""
    return merge_intervals(_daily_supply(fills), THERAPY_KEY, max_gap_days).select(
        *THERAPY_KEY,
        F.col("spell").cast("int").alias("episode_number"),
        F.date_from_unix_date("start").alias("episode_start"),
        F.date_from_unix_date((F.col("stop") - 1).try_cast("int")).alias("episode_end"),
        F.col("intervals").alias("fill_days"),
        F.col("gap").cast("int").alias("gap_before"),
    )


def source_of_business(
    fills: DataFrame, max_gap_days: int, overlap_days: int
) -> DataFrame:
    """Count episodes by drug, start month and source of business.

    A ``RESTART`` follows an earlier episode of the same drug. Otherwise the episode is
    ``NEW_TO_THERAPY`` if the patient had no prior drug, an ``ADD_ON`` if a prior drug continues
    for more than ``overlap_days``, or else a ``SWITCH``.
    """
    prior_window = time_series_window(["patient_id"], "start").rangeBetween(
        Window.unboundedPreceding, -1
    )
    overlap = F.max("stop").over(prior_window) - F.col("start")
    source = (
        F.when(F.col("spell") > 1, "RESTART")
        .when(overlap.isNull(), "NEW_TO_THERAPY")
        .when(overlap > overlap_days, "ADD_ON")
        .otherwise("SWITCH")
    )
    return (
        _merge_supply_intervals(fills, max_gap_days)
        .withColumns(
            {"month": month_start(F.date_from_unix_date("start")), "source": source}
        )
        .groupBy("drug_name", "month", "source")
        .agg(F.count("*").alias("episodes"))
        .withColumn("share", share_of_group_total("episodes", "drug_name", "month"))
    )


def find_overdue_refills(fills: DataFrame, max_gap_days: int) -> DataFrame:
    """Find therapies out of supply, but not yet discontinued, on the last fill date in the data.

    Early refills are carried forward. ``days_overdue`` counts the days without supply, from
    ``due_date`` through that last date, and is at most ``max_gap_days``.
    """
    observation_stop = _supply_intervals(fills).agg(F.max("start") + 1).scalar()
    return (
        shift_overlapping_intervals(_daily_supply(fills), THERAPY_KEY)
        .groupBy(THERAPY_KEY)
        .agg(F.max("stop").alias("due"))
        .withColumn("days_overdue", observation_stop - F.col("due"))
        .where(F.col("days_overdue").between(1, max_gap_days))
        .select(
            *THERAPY_KEY, F.date_from_unix_date("due").alias("due_date"), "days_overdue"
        )
    )


def concurrent_drugs(fills: DataFrame) -> DataFrame:
    """Count patients and overlap days for each pair of drugs with overlapping supply."""
    return (
        find_overlaps(_merge_supply_intervals(fills), "patient_id", "drug_name")
        .groupBy(
            "patient_id",
            F.col("first").alias("drug_a"),
            F.col("second").alias("drug_b"),
        )
        .agg(F.sum("days").alias("days"))
        .groupBy("drug_a", "drug_b")
        .agg(F.count("*").alias("patients"), F.sum("days").alias("overlap_days"))
    )


def count_active_patients(fills: DataFrame) -> DataFrame:
    """Count patients with supply on hand per drug and day, from the first to the last fill.

    Uses a running sum of +1 at each interval start and -1 at each stop, so the cost does not
    depend on interval length.
    """
    events = merge_intervals(_daily_supply(fills), THERAPY_KEY).select(
        "drug_name",
        F.stack(F.lit(2), "start", F.lit(1), "stop", F.lit(-1)).alias("day", "change"),
    )
    calendar = (
        _supply_intervals(fills)
        .agg(F.sequence(F.min("start"), F.max("start")))
        .scalar()
    )
    deltas = checkpoint(
        events.groupBy("drug_name", "day").agg(F.sum("change").alias("change"))
    )
    date_spine = deltas.select("drug_name").distinct().withColumn("days", calendar)
    active_count = cumulative_sum(
        F.zeroifnull("change"), time_series_window(["drug_name"], "day")
    )
    return (
        date_spine.select("drug_name", F.explode("days").alias("day"))
        .join(deltas, ["drug_name", "day"], "left")
        .withColumn("active_patients", active_count)
        .select(
            "drug_name", F.date_from_unix_date("day").alias("day"), "active_patients"
        )
    )
