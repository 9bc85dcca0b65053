"""Rejection risk scoring, so that high-risk claims can be reviewed before submission."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.operators.firsts import ascending_nulls_last, first_per_key
from rxmill.operators.learning import RiskModel
from rxmill.plans.claims.layers import PAID, REJECTED, TIE_BREAKERS, enrich_claims
from rxmill.sources.scratch import checkpoint

_MODEL = RiskModel(
    label="rejected",
    categories=[
        "drug_code",
        "hospital_id",
        "price_band_by_diagnosis",
        "quantity_unknown",
    ],
    numbers=["log_quantity"],
    shrinkage=8.0,
)


def get_first_decisions(raw_df: DataFrame) -> DataFrame:
    """Return each claim's earliest paid or rejected submission, with a ``rejected`` label."""
    status = F.col("payment_status")
    adjudicated_df = raw_df.where(
        F.col("claim_id").isNotNull()
        & F.col("claim_date").isNotNull()
        & status.isin(PAID, REJECTED)
    )
    earliest_df = first_per_key(
        adjudicated_df, ["claim_id"], ascending_nulls_last("claim_date", *TIE_BREAKERS)
    )
    return earliest_df.withColumn("rejected", (status == REJECTED).cast("int"))


def score_rejection_risk(
    raw_df: DataFrame, drugs_df: DataFrame, diagnoses_df: DataFrame, cutoff: date
) -> DataFrame:
    """Train on first decisions before ``cutoff`` and score those on or after it.

    Payers challenge expensive drugs unless the diagnosis justifies them, so the model uses a
    feature cross of the price's order of magnitude and the oncology flag.
    """
    price_band = F.floor(F.log10("price"))
    features_df = enrich_claims(
        get_first_decisions(raw_df), drugs_df, diagnoses_df
    ).withColumns(
        {
            "price_band_by_diagnosis": F.struct(price_band, "oncology_flag").cast(
                "string"
            ),
            "quantity_unknown": F.col("quantity").isNull(),
            "log_quantity": F.log("quantity"),
        }
    )
    features_df = checkpoint(
        features_df.select("claim_id", "claim_date", _MODEL.label, *_MODEL.inputs)
    )
    is_train = F.col("claim_date") < cutoff
    scored_df = _MODEL.fit_and_score(
        features_df.where(is_train), features_df.where(~is_train)
    )
    return scored_df.select("claim_id", "rejected", "probability")
