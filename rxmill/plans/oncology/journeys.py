"""Patient journey analytics: lines of therapy, switches, retention and persistence.

Each transformation first aggregates fills to one row per patient and drug. This bounds the rows
per patient by the number of drugs in the drug master, regardless of claim volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions.dates import month_start, calendar_months_between
from rxmill.functions.numbers import ratio
from rxmill.operators.trends import time_series_window, share_of_group_total
from rxmill.plans.oncology.layers import THERAPY_KEY


def get_therapy_date_ranges(fills: DataFrame) -> DataFrame:
    """Return the first (``start_date``) and last (``last_date``) fill date per patient and drug."""
    return fills.groupBy(THERAPY_KEY).agg(
        F.min("fill_date").alias("start_date"), F.max("fill_date").alias("last_date")
    )


def lines_of_therapy(fills: DataFrame, regimen_days: int) -> DataFrame:
    """Group each patient's drugs into numbered lines of therapy.

    A drug started at most ``regimen_days`` after a line begins belongs to that line's regimen.
    The first drug started after that window begins a new line.
    """

    def accumulate_line_starts(acc: Column, start_date: Column) -> Column:
        in_current_line = (
            F.datediff(start_date, F.try_element_at(acc, F.lit(-1))) <= regimen_days
        )
        return F.when(in_current_line, acc).otherwise(F.array_append(acc, start_date))

    drug_starts = F.sort_array(
        F.collect_set("start_date").over(Window.partitionBy("patient_id"))
    )
    line_starts = F.aggregate(
        "starts", F.array().cast("array<date>"), accumulate_line_starts
    )
    line_starts_to_date = F.filter(
        "openings", lambda line_start: line_start <= F.col("start_date")
    )
    return (
        get_therapy_date_ranges(fills)
        .withColumn("starts", drug_starts)
        .withColumn("openings", line_starts)
        .withColumn("line_number", F.size(line_starts_to_date))
        .groupBy(
            "patient_id",
            "line_number",
            F.element_at("openings", F.col("line_number")).alias("line_start"),
            F.get("openings", "line_number").alias("next_line_start"),
        )
        .agg(
            F.array_join(F.sort_array(F.collect_list("drug_name")), "+").alias(
                "regimen"
            )
        )
    )


def switch_matrix(fills: DataFrame) -> DataFrame:
    """Summarize transitions from the drugs a patient started on one date to those started next."""
    patient_window = time_series_window(["patient_id"], "start_date")
    transitions = (
        get_therapy_date_ranges(fills)
        .repartition("patient_id")
        .groupBy("patient_id", "start_date")
        .agg(F.collect_list("drug_name").alias("drugs"))
        .select(
            "drugs",
            F.lead("drugs").over(patient_window).alias("next_drugs"),
            F.datediff(F.lead("start_date").over(patient_window), "start_date").alias(
                "days"
            ),
        )
    )
    return (
        transitions.withColumn("from_drug", F.explode("drugs"))
        .withColumn("to_drug", F.explode("next_drugs"))
        .groupBy("from_drug", "to_drug")
        .agg(F.count("*").alias("patients"), F.avg("days").alias("avg_days_between"))
        .withColumn("share_of_inflow", share_of_group_total("patients", "to_drug"))
    )


def cohort_retention(fills: DataFrame) -> DataFrame:
    """Return the count and share of patients with a fill each month, by drug and start month."""
    active_months = fills.groupBy(THERAPY_KEY).agg(
        F.collect_set(month_start("fill_date")).alias("months")
    )
    # Every patient is active in their start month, so the maximum count equals the cohort size.
    cohort_size = F.max("active_patients").over(
        Window.partitionBy("drug_name", "cohort_month")
    )
    return (
        active_months.withColumn("cohort_month", F.array_min("months"))
        .withColumn("month", F.explode("months"))
        .withColumn(
            "months_since_start", calendar_months_between("cohort_month", "month")
        )
        .groupBy("drug_name", "cohort_month", "months_since_start")
        .agg(F.count("*").alias("active_patients"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", ratio("active_patients", "cohort_size"))
    )


def persistence_curve(fills: DataFrame, lapse_days: int) -> DataFrame:
    """Compute Kaplan-Meier persistence per drug at each duration with a discontinuation.

    A patient has discontinued if their last fill is more than ``lapse_days`` before the latest fill
    in the data. Other patients may still be on therapy and are right-censored at their last fill.
    """
    max_fill_date = fills.agg(F.max("fill_date")).scalar()
    duration_window = time_series_window(["drug_name"], "days_on_therapy")
    at_risk_window = duration_window.orderBy(F.desc("days_on_therapy"))
    return (
        get_therapy_date_ranges(fills)
        .withColumn("lapsed", F.datediff(max_fill_date, "last_date") > lapse_days)
        .groupBy(
            "drug_name", F.datediff("last_date", "start_date").alias("days_on_therapy")
        )
        .agg(F.count("*").alias("at_risk"), F.count_if("lapsed").alias("stopped"))
        .withColumn("at_risk", F.sum("at_risk").over(at_risk_window))
        .where(F.col("stopped") > 0)
        .withColumn(
            "still_on_therapy",
            F.product(1 - ratio("stopped", "at_risk")).over(duration_window),
        )
    )
