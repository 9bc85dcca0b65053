"""Expected cost model for pharmacy claims, used to impute missing costs and detect mispricing.

The model is multiplicative: quantity times a unit price for the drug, a factor for the payer type
and an annual price trend. A log transform turns it into a linear regression.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.functions.numbers import clamp
from rxmill.functions.text import normalize_ndc
from rxmill.operators.learning import TrendModel
from rxmill.plans.oncology.data_quality import build_drug_name_lookup
from rxmill.plans.oncology.layers import with_payer_type

_MODEL = TrendModel(
    label="log_unit_cost", categories=["product", "payer_type"], numbers=["years"]
)

# Cap price trend extrapolation so a mistyped year cannot produce an extreme estimate.
_TREND_YEARS = 10


def _with_price_factors(
    claims: DataFrame, drugs: DataFrame, payers: DataFrame, cutoff: date
) -> DataFrame:
    """Add the model features. An NDC still unmapped after normalization is a separate product."""
    years_from_cutoff = F.year("fill_date") - cutoff.year
    normalized_ndc = F.when(F.col("drug_name").isNull(), normalize_ndc("drug_ndc"))
    enriched_claims = (
        claims.join(
            build_drug_name_lookup(drugs, "drug_ndc", "drug_name"), "drug_ndc", "left"
        )
        .withColumn("respelt", normalized_ndc)
        .join(
            build_drug_name_lookup(drugs, "respelt", "likely_name"), "respelt", "left"
        )
    )
    return with_payer_type(enriched_claims, payers).withColumns(
        {
            "product": F.coalesce("drug_name", "likely_name", "respelt", "drug_ndc"),
            "payer_type": F.lower("payer_type"),
            "years": clamp(years_from_cutoff, -_TREND_YEARS, _TREND_YEARS),
        }
    )


def predict_expected_costs(
    cleaned_claims: DataFrame, drugs: DataFrame, payers: DataFrame, cutoff: date
) -> DataFrame:
    """Predict ``expected_cost`` for each claim filled on or after ``cutoff``.

    The model is trained on earlier claims, deduplicated so that a redelivered claim counts once.
    """
    training_claims = cleaned_claims.where(
        (F.col("fill_date") < cutoff) & (F.col("cost") > 0)
    ).distinct()
    training_data, scoring_data = (
        _with_price_factors(claims, drugs, payers, cutoff)
        for claims in (
            training_claims,
            cleaned_claims.where(F.col("fill_date") >= cutoff),
        )
    )
    unit_cost = F.col("cost").cast("double") / F.col("quantity")
    predictions = _MODEL.fit_and_score(
        training_data.withColumn("log_unit_cost", F.log(unit_cost)), scoring_data
    )
    expected_cost = F.exp("prediction") * F.col("quantity")
    return predictions.select("claim_id", "cost", expected_cost.alias("expected_cost"))
