"""Prediction of early discontinuation risk as of a therapy's first fill."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmill.operators.learning import RiskModel
from rxmill.plans.oncology.layers import THERAPY_KEY, with_payer_type
from rxmill.plans.oncology.measures import is_persistent
from rxmill.sources.scratch import checkpoint

_MODEL = RiskModel(
    label="stopped_early",
    categories=[
        "drug_name",
        "payer_type",
        "supply_weeks",
        "earlier_drugs",
        "drugs_started",
    ],
    shrinkage=2.0,
)


def therapy_starts(fills: DataFrame, payers: DataFrame) -> DataFrame:
    """Return each therapy's ``stopped_early`` label and its features as of ``start_date``."""
    first_fill = F.min(F.struct("fill_date", "payer_id", "days_supply"))
    therapies = (
        fills.groupBy(THERAPY_KEY)
        .agg(first_fill.alias("first"), F.max("fill_date").alias("last_date"))
        .select(*THERAPY_KEY, "first.*", "last_date")
    )
    patient_window = Window.partitionBy("patient_id").orderBy("fill_date")
    prior_drug_count = F.rank().over(patient_window) - 1
    same_day_drug_count = F.count("*").over(patient_window) - prior_drug_count
    supply_weeks = F.floor(F.col("days_supply") / 7)
    return with_payer_type(therapies, payers).select(
        *THERAPY_KEY,
        F.col("fill_date").alias("start_date"),
        (~is_persistent(F.datediff("last_date", "fill_date")))
        .cast("int")
        .alias("stopped_early"),
        F.lower("payer_type").alias("payer_type"),
        supply_weeks.alias("supply_weeks"),
        prior_drug_count.alias("earlier_drugs"),
        same_day_drug_count.alias("drugs_started"),
    )


def score_discontinuation_risk(
    fills: DataFrame, payers: DataFrame, min_start_date: date, max_start_date: date
) -> DataFrame:
    """Score therapies starting in the inclusive date range with a model trained on earlier ones."""
    start_date = F.col("start_date")
    therapies = checkpoint(
        therapy_starts(fills, payers).where(start_date <= max_start_date)
    )
    predictions = _MODEL.fit_and_score(
        therapies.where(start_date < min_start_date),
        therapies.where(start_date >= min_start_date),
    )
    return predictions.select(
        *THERAPY_KEY, "start_date", "stopped_early", "probability"
    )
