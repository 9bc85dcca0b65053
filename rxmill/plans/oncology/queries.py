"""Oncology report queries, each computed directly from the tables in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxmill.plans.oncology import (
    data_quality,
    journeys,
    kpi,
    layers,
    measures,
    sketches,
    supply,
    uptake,
)
from rxmill.plans.oncology.discontinuation import score_discontinuation_risk
from rxmill.plans.oncology.expected_cost import predict_expected_costs
from rxmill.plans.oncology.switching import (
    COMPETITOR_DRUGS,
    TARGET_DRUG,
    Market,
    switch_flags,
)
from rxmill.sources.tables import (
    DRUG_MDM,
    GEOGRAPHY_MDM,
    PAYER_MDM,
    PROVIDER_MDM,
    RAW_CLAIMS_RX,
)


def _load_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.build_fills(
        onc_clean(spark, data_dir), DRUG_MDM.read(spark, data_dir)
    )


def onc_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed claims with a non-null patient, provider and NDC and a positive quantity."""
    return layers.clean_claims(RAW_CLAIMS_RX.read(spark, data_dir))


def onc_drug_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add drug and brand names to the clean claims, keeping unmapped claims."""
    return layers.map_drugs(onc_clean(spark, data_dir), DRUG_MDM.read(spark, data_dir))


def onc_duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claim IDs that occur more than once after cleaning."""
    return layers.repeated_claims(onc_clean(spark, data_dir))


def onc_unmapped_ndc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NDCs missing from the drug master, with the normalized NDC and any drug it matches."""
    return data_quality.find_unmapped_codes(
        onc_clean(spark, data_dir), DRUG_MDM.read(spark, data_dir)
    )


def onc_claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the claim lag triangle, showing arrival lag and completeness by fill month."""
    return data_quality.lag_triangle(RAW_CLAIMS_RX.read(spark, data_dir))


def onc_reversal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of reversals on each drug's monthly claim count and cost."""
    raw_claims = RAW_CLAIMS_RX.read(spark, data_dir)
    drugs = DRUG_MDM.read(spark, data_dir)
    return data_quality.reversal_impact(raw_claims, drugs)


def onc_patient_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's first and last fill date, claim count and total quantity."""
    return layers.build_patient_fact(onc_drug_mapping(spark, data_dir))


def onc_rolling_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly claims per drug, with rolling three- and six-month averages."""
    return measures.rolling_claims(onc_drug_mapping(spark, data_dir))


def onc_adherence_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the simple adherence ratio and 90-day persistence flag per patient and drug."""
    return measures.compute_adherence(onc_drug_mapping(spark, data_dir))


def onc_switch_flag(
    spark: SparkSession,
    data_dir: str,
    target: str = TARGET_DRUG,
    competitors: Sequence[str] = COMPETITOR_DRUGS,
) -> DataFrame:
    """Return target drug claims, flagged if the patient previously filled a competitor drug."""
    return switch_flags(onc_drug_mapping(spark, data_dir), Market(target, competitors))


def onc_kpi_monthly(
    spark: SparkSession,
    data_dir: str,
    target: str = TARGET_DRUG,
    competitors: Sequence[str] = COMPETITOR_DRUGS,
    calendar_yoy: bool = False,
) -> DataFrame:
    """Compute monthly KPIs per drug and state without writing intermediate layers."""
    claims = onc_drug_mapping(spark, data_dir)
    master_tables = (
        table.read(spark, data_dir)
        for table in (PAYER_MDM, GEOGRAPHY_MDM, PROVIDER_MDM)
    )
    return kpi.monthly_report(
        claims, *master_tables, Market(target, competitors), calendar_yoy
    )


def onc_kpi_weekly(
    spark: SparkSession,
    data_dir: str,
    target: str = TARGET_DRUG,
    competitors: Sequence[str] = COMPETITOR_DRUGS,
) -> DataFrame:
    """Compute weekly KPIs per drug without writing intermediate layers."""
    return kpi.weekly_report(
        onc_drug_mapping(spark, data_dir), Market(target, competitors)
    )


def onc_calendar_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year patient growth per drug, state and calendar month."""
    return uptake.yearly_patient_growth(
        _load_fills(spark, data_dir), GEOGRAPHY_MDM.read(spark, data_dir)
    )


def onc_provider_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly provider adoption per drug and specialty."""
    return uptake.provider_adoption(
        _load_fills(spark, data_dir), PROVIDER_MDM.read(spark, data_dir)
    )


def onc_state_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each drug's claims, patients, cost and payer mix by state, region and nation."""
    geography = GEOGRAPHY_MDM.read(spark, data_dir)
    payers = PAYER_MDM.read(spark, data_dir)
    return uptake.state_utilization(
        onc_drug_mapping(spark, data_dir), geography, payers
    )


def onc_line_of_therapy(
    spark: SparkSession, data_dir: str, regimen_days: int = 28
) -> DataFrame:
    """Derive each patient's numbered lines of therapy, with their start dates and regimens."""
    return journeys.lines_of_therapy(_load_fills(spark, data_dir), regimen_days)


def onc_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient transitions from each drug to the next drug started."""
    return journeys.switch_matrix(_load_fills(spark, data_dir))


def onc_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by month for each drug's monthly cohorts of new patients."""
    return journeys.cohort_retention(_load_fills(spark, data_dir))


def onc_persistence_curve(
    spark: SparkSession, data_dir: str, lapse_days: int = 90
) -> DataFrame:
    """Compute the share of each drug's patients still on therapy, by days since start."""
    return journeys.persistence_curve(_load_fills(spark, data_dir), lapse_days)


def onc_days_covered(
    spark: SparkSession,
    data_dir: str,
    period_days: int = 180,
    adherent_percent: int = 80,
) -> DataFrame:
    """Compute the proportion of days covered (PDC) over each therapy's first ``period_days``."""
    return supply.compute_days_covered(
        _load_fills(spark, data_dir), period_days, adherent_percent
    )


def onc_therapy_episodes(
    spark: SparkSession, data_dir: str, max_gap_days: int = 60
) -> DataFrame:
    """Split each therapy into episodes at supply gaps longer than ``max_gap_days``."""
    return supply.build_episodes(_load_fills(spark, data_dir), max_gap_days)


def onc_source_of_business(
    spark: SparkSession, data_dir: str, max_gap_days: int = 60, overlap_days: int = 30
) -> DataFrame:
    """Classify each drug's monthly starts as new patients, switches, add-ons or restarts."""
    return supply.source_of_business(
        _load_fills(spark, data_dir), max_gap_days, overlap_days
    )


def onc_overdue_refills(
    spark: SparkSession, data_dir: str, max_gap_days: int = 60
) -> DataFrame:
    """Build an outreach list of patients whose supply recently ran out without a refill."""
    return supply.find_overdue_refills(_load_fills(spark, data_dir), max_gap_days)


def onc_concurrent_therapy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drug pairs that patients take concurrently, based on overlapping days of supply."""
    return supply.concurrent_drugs(_load_fills(spark, data_dir))


def onc_active_patients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients with supply on hand per drug and calendar day."""
    return supply.count_active_patients(_load_fills(spark, data_dir))


def approx_claim_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of claim cost per drug and payer type."""
    claims = onc_drug_mapping(spark, data_dir)
    payers = PAYER_MDM.read(spark, data_dir)
    return sketches.estimate_cost_percentiles(claims, payers, percents=(50, 90, 99))


def approx_drug_patient_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of patients on either drug and on both, for each drug pair."""
    return sketches.estimate_patient_overlap(_load_fills(spark, data_dir))


def onc_discontinuation_model(
    spark: SparkSession,
    data_dir: str,
    first_start: date = date(2024, 1, 1),
    last_start: date = date(2024, 6, 30),
) -> DataFrame:
    """Predict the risk of discontinuation before 90 days for therapies started in a date range."""
    payers = PAYER_MDM.read(spark, data_dir)
    return score_discontinuation_risk(
        _load_fills(spark, data_dir), payers, first_start, last_start
    )


def onc_expected_cost_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the cost of each claim filled on or after ``cutoff``, training on earlier claims."""
    drugs = DRUG_MDM.read(spark, data_dir)
    payers = PAYER_MDM.read(spark, data_dir)
    return predict_expected_costs(onc_clean(spark, data_dir), drugs, payers, cutoff)
