"""Verify that every deterministic job and report matches its reference SQL."""

import pytest

from rxmill.plans.claims import jobs as claims_jobs
from rxmill.plans.claims import queries as claims
from rxmill.plans.claims import sql as claims_sql
from rxmill.plans.feed import jobs as feed_jobs
from rxmill.plans.feed import queries as feed
from rxmill.plans.feed import sql as feed_sql
from rxmill.plans.integrity import queries as integrity
from rxmill.plans.integrity import sql as integrity_sql
from rxmill.plans.oncology import jobs as oncology_jobs
from rxmill.plans.oncology import queries as oncology
from rxmill.plans.oncology import sql as oncology_sql
from rxmill.plans.providers import queries as providers
from rxmill.plans.providers import sql as providers_sql
from rxmill.plans.sales import jobs as sales_jobs
from rxmill.plans.sales import queries as sales
from rxmill.plans.sales import sql as sales_sql
from rxmill.plans.workforce import queries as workforce
from rxmill.plans.workforce import sql as workforce_sql
from tests.support.compare import assert_matches_sql

EXPECTED_SQL_BY_JOB = {
    claims_jobs.claims_revenue_job: claims_sql.DRUG_REPORT,
    claims.claims_quality_job: claims_sql.RECONCILIATION,
    claims.claims_stage: claims_sql.STAGED_CLAIMS,
    claims.claims_dedup: claims_sql.LATEST_CLAIMS,
    claims.claims_enrich: claims_sql.ENRICHED_CLAIMS,
    claims.claims_paid_revenue: claims_sql.PAID_REVENUE,
    claims.claims_drug_kpi: claims_sql.DRUG_REPORT,
    claims.claims_revenue_leakage: claims_sql.REVENUE_LEAKAGE,
    claims.claims_orphans: claims_sql.UNMATCHED_CLAIMS,
    claims.claims_qc_unpaid: claims_sql.UNPAID_CLAIMS,
    claims.claims_revenue_totals: claims_sql.REVENUE_TOTALS,
    claims.claims_oncology_split: claims_sql.ONCOLOGY_SPLIT,
    claims.claims_status_share: claims_sql.STATUS_SHARE,
    claims.claims_avg_price: claims_sql.AVERAGE_PRICE,
    claims.claims_top_hospitals: claims_sql.TOP_HOSPITALS,
    claims.claims_top_patients: claims_sql.TOP_PATIENTS,
    claims.claims_monthly_trend: claims_sql.MONTHLY_TREND,
    claims.claims_resubmission_outcomes: claims_sql.RESUBMISSION_OUTCOMES,
    oncology_jobs.onc_corrections_merge: oncology_sql.CURRENT_CLAIMS,
    oncology_jobs.onc_claims_fact_job: oncology_sql.CLAIMS_FACT,
    oncology_jobs.onc_monthly_kpi_job: oncology_sql.MONTHLY_KPIS,
    oncology_jobs.onc_weekly_kpi_job: oncology_sql.WEEKLY_KPIS,
    oncology.onc_clean: oncology_sql.CLEAN_CLAIMS,
    oncology.onc_drug_mapping: oncology_sql.MAPPED_CLAIMS,
    oncology.onc_duplicate_claims: oncology_sql.DUPLICATE_CLAIMS,
    oncology.onc_unmapped_ndc: oncology_sql.UNMAPPED_CODES,
    oncology.onc_claim_lag_triangle: oncology_sql.LAG_TRIANGLE,
    oncology.onc_reversal_impact: oncology_sql.REVERSAL_IMPACT,
    oncology.onc_patient_fact: oncology_sql.PATIENT_FACT,
    oncology.onc_rolling_claims: oncology_sql.ROLLING_CLAIMS,
    oncology.onc_adherence_persistence: oncology_sql.ADHERENCE_PERSISTENCE,
    oncology.onc_switch_flag: oncology_sql.SWITCH_FLAGS,
    oncology.onc_kpi_monthly: oncology_sql.MONTHLY_KPIS,
    oncology.onc_kpi_weekly: oncology_sql.WEEKLY_KPIS,
    oncology.onc_calendar_yoy_growth: oncology_sql.YEARLY_PATIENT_GROWTH,
    oncology.onc_provider_adoption: oncology_sql.PROVIDER_ADOPTION,
    oncology.onc_state_utilization: oncology_sql.STATE_UTILIZATION,
    oncology.onc_line_of_therapy: oncology_sql.LINES_OF_THERAPY,
    oncology.onc_switch_matrix: oncology_sql.SWITCH_MATRIX,
    oncology.onc_cohort_retention: oncology_sql.COHORT_RETENTION,
    oncology.onc_persistence_curve: oncology_sql.PERSISTENCE_CURVE,
    oncology.onc_days_covered: oncology_sql.DAYS_COVERED,
    oncology.onc_therapy_episodes: oncology_sql.EPISODES,
    oncology.onc_source_of_business: oncology_sql.SOURCE_OF_BUSINESS,
    oncology.onc_overdue_refills: oncology_sql.OVERDUE_REFILLS,
    oncology.onc_concurrent_therapy: oncology_sql.CONCURRENT_DRUGS,
    oncology.onc_active_patients_daily: oncology_sql.ACTIVE_PATIENTS,
    providers.provider_master_reconciliation: providers_sql.MASTER_DATA_ISSUES,
    sales_jobs.sales_keyed_landing: sales_sql.DISPOSITIONS,
    sales_jobs.sales_date_drug_layout: sales_sql.INVENTORY,
    sales_jobs.sales_quality_job: sales_sql.QUALITY_SUMMARY,
    sales_jobs.sales_master_lists: sales_sql.MASTER_LISTS,
    sales_jobs.sales_kpi_job: sales_sql.MONTHLY_KPIS,
    sales.sales_clean: sales_sql.CLEAN_SALES,
    sales.sales_daily_totals: sales_sql.DAILY_TOTALS,
    sales.sales_null_profile: sales_sql.NULL_PROFILE,
    sales.sales_duplicate_keys: sales_sql.DUPLICATE_KEYS,
    sales.sales_negative_rows: sales_sql.NEGATIVE_ROWS,
    sales.sales_outliers: sales_sql.OUTLIERS,
    sales.sales_missing_npi: sales_sql.MISSING_NPI,
    sales.sales_region_coverage: sales_sql.LOW_VOLUME_REGIONS,
    sales.sales_monthly: sales_sql.MONTHLY_TOTALS,
    sales.sales_provider_rank: sales_sql.PROVIDER_RANKS,
    sales.sales_rolling_metrics: sales_sql.ROLLING_METRICS,
    sales.sales_business_view: sales_sql.BUSINESS_VIEW,
    sales.sales_portfolio: sales_sql.PORTFOLIO,
    sales.sales_kpi_monthly: sales_sql.MONTHLY_KPIS,
    sales.sales_price_volume_bridge: sales_sql.PRICE_VOLUME_BRIDGE,
    sales.sales_claims_reconciliation: sales_sql.CLAIMS_RECONCILIATION,
    sales.sales_prescriber_deciles: sales_sql.PRESCRIBER_DECILES,
    integrity.landing_constraint_check: integrity_sql.LANDING_VIOLATIONS,
    integrity.master_constraint_check: integrity_sql.MASTER_VIOLATIONS,
    feed_jobs.feed_rejected_fields: feed_sql.REJECTED_FIELDS,
    feed_jobs.feed_provider_history: feed_sql.PROVIDER_HISTORY,
    feed.feed_delivery_changes: feed_sql.DELIVERY_CHANGES,
    feed.feed_outcome_report: feed_sql.OUTCOME_REPORT,
    workforce.staff_second_salary: workforce_sql.SECOND_SALARY,
    workforce.staff_second_salary_below_max: workforce_sql.SALARY_BELOW_MAXIMUM,
    workforce.staff_salary_report: workforce_sql.SALARY_REPORT,
    workforce.staff_name_palindromes: workforce_sql.NAME_PALINDROMES,
    workforce.punch_inside_now: workforce_sql.CLOCKED_IN_EMPLOYEES,
    workforce.punch_visit_hours: workforce_sql.VISIT_HOURS,
    workforce.punch_total_hours: workforce_sql.TOTAL_HOURS,
    workforce.punch_missed_punches: workforce_sql.MISSED_PUNCHES,
    workforce.punch_daily_peak_occupancy: workforce_sql.DAILY_PEAK_OCCUPANCY,
}


@pytest.mark.parametrize("query", EXPECTED_SQL_BY_JOB, ids=lambda query: query.__name__)
def test_result_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL_BY_JOB[query], data_dir)
