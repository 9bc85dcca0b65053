"""Reports over the raw, untyped records of all deliveries."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.functions.dates import is_between_dates
from rxmill.functions.text import empty_to_null, normalize_text
from rxmill.operators.records import find_unparseable_values
from rxmill.operators.trends import share_of_group_total
from rxmill.plans.feed.deliveries import blank_as_null, collect_delivery_dates
from rxmill.sources.inline import inline_table
from rxmill.sources.tables import TREATMENTS

_TREATMENT_KEY = ("patient_id", "line_of_therapy")
_COMPARE_COLUMNS = ("drug_name", "treatment_start", "outcome", "hcp_id")


def rejected_fields(feed: DataFrame) -> DataFrame:
    """Return values that fail to parse as their declared type, with delivery, file and patient."""
    patient_id = empty_to_null("patient_id").alias("patient_id")
    return find_unparseable_values(
        feed, TREATMENTS, "delivered_on", "file_name", patient_id
    )


def delivery_changes(feed: DataFrame) -> DataFrame:
    """Return the treatments each delivery adds, removes or changes relative to the previous one.

    Each record is emitted twice: as ``is_now`` in its own delivery and as ``was_before`` in the
    next. Two aggregations then compare the sets of values without collecting them.
    """
    delivery_pairs = inline_table(
        feed.sparkSession,
        pairwise(collect_delivery_dates(feed)),
        "delivered_on date, next_delivery date",
    )
    stacked_dates = F.stack(
        F.lit(2), "delivered_on", F.lit(True), "next_delivery", F.lit(False)
    )
    in_current = F.col("is_now")
    in_previous = F.col("was_before")
    change_type = (
        F.when(~F.bool_or(in_previous), "ADDED")
        .when(~F.bool_or(in_current), "REMOVED")
        .when(F.bool_or(in_current != in_previous), "CHANGED")
    )
    return (
        blank_as_null(feed)
        .dropna(subset=_TREATMENT_KEY)
        .join(delivery_pairs, "delivered_on", "left")
        .select(
            *_TREATMENT_KEY,
            *_COMPARE_COLUMNS,
            stacked_dates.alias("delivered_on", "is_own")
        )
        .where(F.col("delivered_on").isNotNull())
        .groupBy("delivered_on", *_TREATMENT_KEY, *_COMPARE_COLUMNS)
        .agg(
            F.bool_or("is_own").alias("is_now"),
            F.bool_or(~F.col("is_own")).alias("was_before"),
        )
        .groupBy("delivered_on", *_TREATMENT_KEY)
        .agg(change_type.alias("change_type"))
        .where(F.col("change_type").isNotNull())
    )


def outcome_report(feed: DataFrame) -> DataFrame:
    """Count patients and providers by drug, line of therapy and outcome in the latest delivery."""
    group_columns = ("drug_name", "line_of_therapy", "outcome")
    latest_date = feed.agg(F.max("delivered_on")).first()[0]
    normalized_columns = (
        empty_to_null(normalize_text(name)).alias(name)
        for name in (*group_columns, "patient_id", "hcp_id")
    )
    return (
        feed.where(is_between_dates("delivered_on", latest_date, latest_date))
        .select(*normalized_columns)
        .where(F.col("patient_id").isNotNull())
        .groupBy(*group_columns)
        .agg(
            F.count_distinct("patient_id").alias("patients"),
            F.count_distinct("hcp_id").alias("providers"),
        )
        .withColumn(
            "outcome_share",
            share_of_group_total("patients", "drug_name", "line_of_therapy"),
        )
    )
