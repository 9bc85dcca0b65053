"""DuckDB SQL equivalents of the oncology queries, over views named after the input tables."""

CLEAN_CLAIMS = """
SELECT * FROM raw_claims_rx
WHERE quantity > 0 AND NOT (patient_id IS NULL OR provider_id IS NULL OR drug_ndc IS NULL)
"""

MAPPED_CLAIMS = f"""
SELECT clean.*, drug_name, brand_name
FROM ({CLEAN_CLAIMS}) clean LEFT JOIN drug_mdm ON drug_ndc = ndc_code
"""

FILLS = f"""
SELECT clean.*, drug_name, date_trunc('month', fill_date)::DATE AS month
FROM ({CLEAN_CLAIMS}) clean
JOIN (SELECT DISTINCT ndc_code, drug_name FROM drug_mdm) ON drug_ndc = ndc_code
WHERE fill_date IS NOT NULL AND drug_name IS NOT NULL
"""

_THERAPIES = f"""
SELECT patient_id, drug_name, min(fill_date) AS started, max(fill_date) AS ended
FROM ({FILLS}) GROUP BY ALL
"""

_SUPPLY = f"""
SELECT patient_id, drug_name, fill_date, max(days_supply) AS days
FROM ({FILLS}) WHERE days_supply > 0 GROUP BY ALL
"""

_COVERED_DAYS = f"""
SELECT DISTINCT patient_id, drug_name, fill_date + step::INT AS day
FROM (SELECT *, unnest(range(days)) AS step FROM ({_SUPPLY}))
"""

_PAYER_MIX = """
100 * count(*) FILTER (payer_type = 'Commercial') / count(*) AS payer_commercial_pct,
100 * count(*) FILTER (payer_type = 'Medicare') / count(*) AS payer_medicare_pct,
100 * count(*) FILTER (payer_type = 'Medicaid') / count(*) AS payer_medicaid_pct
"""

DUPLICATE_CLAIMS = f"""
SELECT claim_id, count(*) AS duplicate_count FROM ({CLEAN_CLAIMS})
GROUP BY ALL HAVING duplicate_count > 1
"""

CLAIMS_FACT = f"""
SELECT claim_id, patient_id, provider_id, payer_id, drug_name, brand_name, fill_date, quantity,
       days_supply, cost, if(row_number() OVER therapy > 1, 'Refill', 'New') AS claim_type
FROM ({MAPPED_CLAIMS})
WINDOW therapy AS (
    PARTITION BY patient_id, drug_name
    ORDER BY fill_date, claim_id, provider_id, payer_id, brand_name, quantity, days_supply, cost
)
"""

PATIENT_FACT = f"""
SELECT patient_id, min(fill_date) AS first_claim_date, max(fill_date) AS last_claim_date,
       count(*) AS total_claims, sum(quantity)::BIGINT AS total_quantity
FROM ({MAPPED_CLAIMS}) GROUP BY ALL
"""

ROLLING_CLAIMS = f"""
WITH months AS (
    SELECT drug_name, date_trunc('month', fill_date)::DATE AS month_start, count(*) AS claims
    FROM ({MAPPED_CLAIMS}) GROUP BY ALL
)
SELECT drug_name, month_start,
       claims AS claims_r3m, avg(claims) OVER (drug ROWS 2 PRECEDING) AS rolling_r3m_avg,
       claims AS claims_r6m, avg(claims) OVER (drug ROWS 5 PRECEDING) AS rolling_r6m_avg
FROM months WINDOW drug AS (PARTITION BY drug_name ORDER BY month_start)
"""

_CLAIMS_WITH_HISTORY = f"""
SELECT *, supply / nullif(span, 0) AS pdc, coalesce(span >= 90, false) AS persistent,
       coalesce(fill_date > competitor_date, false) AS switched
FROM (
    SELECT *, sum(days_supply) OVER therapy AS supply,
           max(fill_date) OVER therapy - min(fill_date) OVER therapy AS span,
           min(if(drug_name IN ('Dorzumel', 'Hexbriva'), fill_date, NULL))
               OVER (PARTITION BY patient_id) AS competitor_date
    FROM ({CLAIMS_FACT}) WINDOW therapy AS (PARTITION BY patient_id, drug_name)
)
"""

ADHERENCE_PERSISTENCE = f"""
SELECT DISTINCT patient_id, drug_name, pdc, persistent::INT AS persistent_flag
FROM ({_CLAIMS_WITH_HISTORY})
"""

SWITCH_FLAGS = f"""
SELECT patient_id, drug_name, switched::INT AS switched
FROM ({_CLAIMS_WITH_HISTORY}) WHERE drug_name = 'Quelvatra'
"""

_VOLUME_AND_ADHERENCE = """
count(*) AS total_claims,
count(DISTINCT patient_id) AS unique_patients,
count(*) FILTER (claim_type = 'New') AS new_patient_starts,
avg((claim_type = 'Refill')::INT) AS refill_rate,
avg(pdc) FILTER (drug_name IS NOT NULL) AS adherence_pdc,
if(drug_name IS NULL, NULL, count(DISTINCT patient_id) FILTER (persistent) / unique_patients)
    AS persistence_rate
"""

_SWITCH_RATE = """
if(drug_name = 'Quelvatra', count(DISTINCT patient_id) FILTER (switched) / unique_patients, NULL)
    AS switch_rate
"""

WEEKLY_KPIS = f"""
SELECT year(fill_date)::INT AS year,
       strftime(fill_date, '%U')::INT + (dayofweek(date_trunc('year', fill_date)) > 0)::INT AS week,
       drug_name, {_VOLUME_AND_ADHERENCE}, {_SWITCH_RATE}
FROM ({_CLAIMS_WITH_HISTORY}) GROUP BY 1, 2, 3
"""

MONTHLY_KPIS = f"""
WITH claims AS (
    SELECT *, date_trunc('month', fill_date)::DATE AS month_start FROM ({_CLAIMS_WITH_HISTORY})
)
SELECT year(month_start)::INT AS year, month(month_start)::INT AS month, drug_name, state,
       {_VOLUME_AND_ADHERENCE},
       1 - persistence_rate AS discontinuation_rate,
       total_claims / unique_patients AS avg_claims_per_patient,
       {_PAYER_MIX},
       total_claims AS state_total_claims,
       min(rolling_r3m_avg) AS r3m_claims_avg,
       min(rolling_r6m_avg) AS r6m_claims_avg,
       unique_patients / lag(count(DISTINCT patient_id))
           OVER (PARTITION BY drug_name, state ORDER BY month_start) - 1 AS yoy_patient_growth,
       count(DISTINCT provider_id) / (SELECT nullif(count(*), 0) FROM provider_mdm)
           AS provider_adoption_rate,
       {_SWITCH_RATE}
FROM claims
LEFT JOIN payer_mdm USING (payer_id)
LEFT JOIN geography_mdm USING (provider_id)
LEFT JOIN ({ROLLING_CLAIMS}) USING (drug_name, month_start)
GROUP BY month_start, drug_name, state
"""

CURRENT_CLAIMS = """
SELECT DISTINCT ON (claim_id) *
FROM (SELECT *, min(created_at) OVER (PARTITION BY claim_id) AS first_loaded_at FROM raw_claims_rx)
ORDER BY claim_id, created_at DESC NULLS LAST, patient_id, provider_id, payer_id, drug_ndc,
         fill_date, days_supply, quantity, cost, service_code
"""

UNMAPPED_CODES = f"""
WITH codes AS (
    SELECT drug_ndc, trim(drug_ndc, ' ') AS code, split(code, '-') AS part, count(*) AS claims
    FROM ({CLEAN_CLAIMS}) ANTI JOIN drug_mdm ON drug_ndc = ndc_code GROUP BY drug_ndc
), spelt AS (
    SELECT drug_ndc, claims,
           CASE WHEN code SIMILAR TO '[0-9]{{11}}'
                THEN concat_ws('-', code[1:5], code[6:9], code[10:11])
                WHEN code SIMILAR TO '[0-9]{{1,5}}-[0-9]{{1,4}}-[0-9]{{1,2}}'
                THEN format('{{:0>5}}-{{:0>4}}-{{:0>2}}', part[1], part[2], part[3])
           END AS standard_ndc
    FROM codes
)
SELECT *, (SELECT min(drug_name) FROM drug_mdm WHERE ndc_code = standard_ndc) AS drug_name
FROM spelt
"""

LAG_TRIANGLE = """
WITH arrivals AS (
    SELECT DISTINCT ON (claim_id) date_trunc('month', fill_date)::DATE AS fill_month,
           greatest(date_diff('month', fill_date, created_at::DATE), 0)::INT AS lag_months
    FROM raw_claims_rx WHERE fill_date IS NOT NULL AND created_at IS NOT NULL
    ORDER BY claim_id, created_at, fill_date
)
SELECT fill_month, lag_months, count(*) AS claims,
       (sum(count(*)) OVER (PARTITION BY fill_month ORDER BY lag_months))::BIGINT
           AS cumulative_claims,
       cumulative_claims / sum(count(*)) OVER (PARTITION BY fill_month) AS completeness
FROM arrivals GROUP BY 1, 2
"""

YEARLY_PATIENT_GROWTH = f"""
WITH cells AS (
    SELECT month, drug_name, state, count(DISTINCT patient_id) AS unique_patients
    FROM ({FILLS}) LEFT JOIN geography_mdm USING (provider_id) GROUP BY ALL
)
SELECT cells.*, prior.unique_patients AS prior_year_patients,
       cells.unique_patients / prior.unique_patients - 1 AS yoy_patient_growth
FROM cells
LEFT JOIN cells prior
    ON prior.month + INTERVAL 1 YEAR = cells.month AND prior.drug_name = cells.drug_name
   AND prior.state IS NOT DISTINCT FROM cells.state
"""

PROVIDER_ADOPTION = f"""
WITH adopters AS (
    SELECT drug_name, specialty, provider_id, min(month) AS month
    FROM ({FILLS}) JOIN provider_mdm USING (provider_id) GROUP BY ALL
), months AS (
    SELECT drug_name, specialty, month, count(*) AS new_adopters,
           (sum(count(*)) OVER (PARTITION BY drug_name, specialty ORDER BY month))::BIGINT
               AS total_adopters
    FROM adopters GROUP BY 1, 2, 3
)
SELECT *, total_adopters / (
    SELECT count(*) FROM provider_mdm p WHERE p.specialty IS NOT DISTINCT FROM months.specialty
) AS adoption_rate
FROM months
"""

_UTILIZATION = f"""
count(*) AS total_claims, count(DISTINCT patient_id) AS unique_patients,
sum(cost)::DECIMAL(28, 2) AS total_cost, {_PAYER_MIX}
FROM claims
"""

STATE_UTILIZATION = f"""
WITH claims AS (
    SELECT * FROM ({MAPPED_CLAIMS})
    LEFT JOIN payer_mdm USING (payer_id) LEFT JOIN geography_mdm USING (provider_id)
)
SELECT 'state' AS level, drug_name, region, state, {_UTILIZATION} GROUP BY 2, 3, 4
UNION ALL SELECT 'region', drug_name, region, NULL, {_UTILIZATION} GROUP BY 2, 3
UNION ALL SELECT 'national', drug_name, NULL, NULL, {_UTILIZATION} GROUP BY 2
"""

LINES_OF_THERAPY = f"""
WITH RECURSIVE therapies AS ({_THERAPIES}), lines AS (
    SELECT patient_id, 1 AS line_number, min(started) AS line_start FROM therapies GROUP BY 1
    UNION ALL
    SELECT patient_id, line_number + 1, min(started)
    FROM lines JOIN therapies USING (patient_id) WHERE started - line_start > 28 GROUP BY 1, 2
)
SELECT patient_id, line_number, line_start,
       lead(line_start) OVER (PARTITION BY patient_id ORDER BY line_number) AS next_line_start,
       string_agg(drug_name, '+' ORDER BY drug_name) AS regimen
FROM lines JOIN therapies USING (patient_id)
WHERE started - line_start BETWEEN 0 AND 28
GROUP BY 1, 2, 3
"""

SWITCH_MATRIX = f"""
WITH steps AS (
    SELECT *, dense_rank() OVER (PARTITION BY patient_id ORDER BY started) AS step
    FROM ({_THERAPIES})
)
SELECT a.drug_name AS from_drug, b.drug_name AS to_drug, count(*) AS patients,
       avg(b.started - a.started) AS avg_days_between,
       count(*) / sum(count(*)) OVER (PARTITION BY b.drug_name) AS share_of_inflow
FROM steps a JOIN steps b ON a.patient_id = b.patient_id AND a.step + 1 = b.step
GROUP BY 1, 2
"""

COHORT_RETENTION = f"""
WITH fills AS (
    SELECT *, min(month) OVER (PARTITION BY patient_id, drug_name) AS cohort_month FROM ({FILLS})
), cohorts AS (
    SELECT drug_name, cohort_month, count(DISTINCT patient_id) AS size FROM fills GROUP BY ALL
)
SELECT drug_name, cohort_month, date_diff('month', cohort_month, month)::INT AS months_since_start,
       count(DISTINCT patient_id) AS active_patients, size AS cohort_size,
       active_patients / size AS retention
FROM fills JOIN cohorts USING (drug_name, cohort_month) GROUP BY 1, 2, 3, 5
"""

PERSISTENCE_CURVE = f"""
WITH durations AS (
    SELECT drug_name, (ended - started)::INT AS days, max(ended) OVER () - ended > 90 AS lapsed
    FROM ({_THERAPIES})
), stops AS (
    SELECT drug_name, days AS days_on_therapy, count(*) AS stopped
    FROM durations WHERE lapsed GROUP BY ALL
), risks AS (
    SELECT drug_name, days_on_therapy, count(*) AS at_risk, stopped
    FROM stops JOIN durations USING (drug_name) WHERE days >= days_on_therapy GROUP BY ALL
)
SELECT *, product(1 - stopped / at_risk) OVER (PARTITION BY drug_name ORDER BY days_on_therapy)
              AS still_on_therapy
FROM risks
"""

_CARRYOVER_SUPPLY = f"""
WITH RECURSIVE supply AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id, drug_name ORDER BY fill_date) AS nth
    FROM ({_SUPPLY})
), cover AS (
    SELECT patient_id, drug_name, nth, fill_date AS index_date, fill_date AS begins, days
    FROM supply WHERE nth = 1
    UNION ALL
    SELECT patient_id, drug_name, s.nth, index_date, greatest(fill_date, begins + c.days), s.days
    FROM cover c JOIN supply s USING (patient_id, drug_name) WHERE s.nth = c.nth + 1
)
FROM cover
"""

DAYS_COVERED = f"""
WITH supply AS ({_SUPPLY}), days AS (
    SELECT patient_id, drug_name, index_date, begins - index_date + unnest(range(days)) AS day,
           least(180, (SELECT max(fill_date) FROM supply) - index_date + 1)::INT AS period_days
    FROM ({_CARRYOVER_SUPPLY})
)
SELECT patient_id, drug_name, index_date, period_days, count(*)::INT AS covered_days,
       covered_days / period_days AS pdc, 5 * covered_days >= 4 * period_days AS adherent
FROM days WHERE day < period_days GROUP BY 1, 2, 3, 4
"""

EPISODES = f"""
WITH supply AS ({_SUPPLY}), gaps AS (
    SELECT *, fill_date - (
        SELECT max(e.fill_date + e.days) FROM supply e
        WHERE e.patient_id = s.patient_id AND e.drug_name = s.drug_name
          AND e.fill_date < s.fill_date
    ) AS gap
    FROM supply s
), openers AS (
    SELECT patient_id, drug_name, fill_date, gap::INT AS gap_before,
           (row_number() OVER (PARTITION BY patient_id, drug_name ORDER BY fill_date))::INT AS nth
    FROM gaps WHERE gap IS NULL OR gap > 60
)
SELECT patient_id, drug_name, nth AS episode_number, min(s.fill_date) AS episode_start,
       max(s.fill_date + days - 1) AS episode_end, count(*) AS fill_days, gap_before
FROM supply s ASOF JOIN openers USING (patient_id, drug_name, fill_date)
GROUP BY ALL
"""

CONCURRENT_DRUGS = f"""
WITH covered AS ({_COVERED_DAYS})
SELECT a.drug_name AS drug_a, b.drug_name AS drug_b, count(DISTINCT patient_id) AS patients,
       count(*) AS overlap_days
FROM covered a JOIN covered b USING (patient_id, day) WHERE a.drug_name < b.drug_name GROUP BY ALL
"""

ACTIVE_PATIENTS = f"""
WITH supply AS ({_SUPPLY}), calendar AS (
    SELECT drug_name, first_day + unnest(range(last_day - first_day + 1))::INT AS day
    FROM (
        SELECT DISTINCT drug_name, min(fill_date) OVER () AS first_day,
               max(fill_date) OVER () AS last_day
        FROM supply
    )
)
SELECT drug_name, day, count(patient_id) AS active_patients
FROM calendar LEFT JOIN ({_COVERED_DAYS}) USING (drug_name, day) GROUP BY ALL
"""

OVERDUE_REFILLS = f"""
SELECT patient_id, drug_name, max(begins + days) AS due_date,
       (SELECT max(fill_date) FROM ({_SUPPLY})) - due_date + 1 AS days_overdue
FROM ({_CARRYOVER_SUPPLY}) GROUP BY 1, 2 HAVING days_overdue BETWEEN 1 AND 60
"""

SOURCE_OF_BUSINESS = f"""
WITH episodes AS ({EPISODES}), starts AS (
    SELECT own.drug_name, date_trunc('month', own.episode_start)::DATE AS month,
           CASE WHEN own.episode_number > 1 THEN 'RESTART'
                WHEN count(other.patient_id) = 0 THEN 'NEW_TO_THERAPY'
                WHEN bool_or(other.episode_end >= own.episode_start + 30) THEN 'ADD_ON'
                ELSE 'SWITCH'
           END AS source
    FROM episodes own
    LEFT JOIN episodes other
        ON other.patient_id = own.patient_id AND other.episode_start < own.episode_start
    GROUP BY own.patient_id, own.drug_name, own.episode_number, own.episode_start
)
SELECT drug_name, month, source, count(*) AS episodes,
       count(*) / sum(count(*)) OVER (PARTITION BY drug_name, month) AS share
FROM starts GROUP BY 1, 2, 3
"""

REVERSAL_IMPACT = """
SELECT drug_name, date_trunc('month', fill_date)::DATE AS month,
       count(*) FILTER (quantity > 0) AS claims, count(*) FILTER (quantity < 0) AS reversals,
       (sum(cost) FILTER (quantity > 0))::DECIMAL(28, 2) AS gross_cost,
       sum(cost)::DECIMAL(28, 2) AS net_cost, reversals / nullif(claims, 0) AS reversal_rate
FROM raw_claims_rx LEFT JOIN drug_mdm ON drug_ndc = ndc_code
WHERE quantity <> 0 AND NOT (patient_id IS NULL OR provider_id IS NULL OR drug_ndc IS NULL)
GROUP BY 1, 2
"""
