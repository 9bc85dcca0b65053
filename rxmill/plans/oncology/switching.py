"""Detection of patient switches from a competitor drug to the target drug."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.operators.joins import join_null_safe

# Default target brand and competitors for reports.
TARGET_DRUG = "Quelvatra"
COMPETITOR_DRUGS = ("Dorzumel", "Hexbriva")


@dataclass(frozen=True)
class Market:
    """A target drug and its competitors, named exactly as in the drug master."""

    target: str = TARGET_DRUG
    competitors: Sequence[str] = COMPETITOR_DRUGS

    @property
    def is_target(self) -> Column:
        """Whether a row's ``drug_name`` is the target."""
        return F.col("drug_name") == self.target

    @property
    def is_competitor(self) -> Column:
        """Whether a row's ``drug_name`` is a competitor."""
        return F.col("drug_name").isin(list(self.competitors))


def switch_flags(claims: DataFrame, market: Market) -> DataFrame:
    """Return each target claim with ``switched`` = 1 if strictly after a competitor claim, else 0.

    Only the patient's first competitor fill date is needed, which avoids a many-to-many self-join.
    """
    exposure = (
        claims.where(market.is_competitor)
        .groupBy("patient_id")
        .agg(F.min("fill_date").alias("competitor_date"))
    )
    switched = F.when(F.col("fill_date") > F.col("competitor_date"), 1).otherwise(0)
    return join_null_safe(
        claims.where(market.is_target), exposure, ["patient_id"], "left"
    ).select("patient_id", "drug_name", switched.alias("switched"))
