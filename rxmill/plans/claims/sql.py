"""DuckDB reference queries for medical claims, run against views named after the input tables."""

STAGED_CLAIMS = (
    "SELECT * FROM raw_claims WHERE claim_date IS NOT NULL AND quantity IS NOT NULL"
)

LATEST_CLAIMS = f"""
SELECT DISTINCT ON (claim_id) * FROM ({STAGED_CLAIMS})
ORDER BY claim_id, claim_date DESC, patient_id, drug_code, icd_code, quantity, price, doctor_id,
         hospital_id, payment_status
"""

ENRICHED_CLAIMS = f"""
SELECT * FROM ({LATEST_CLAIMS})
LEFT JOIN drug_master USING (drug_code)
LEFT JOIN icd_master USING (icd_code)
"""

_PAID = f"""
SELECT *, quantity * price AS revenue FROM ({ENRICHED_CLAIMS})
WHERE payment_status = 'PAID' AND active_flag = 1
"""

PAID_REVENUE = f"""
WITH paid AS ({_PAID})
SELECT *, (SELECT sum(revenue) FROM paid)::BIGINT AS total_revenue,
       (sum(revenue) OVER (PARTITION BY drug_name))::BIGINT AS drug_revenue
FROM paid
"""

DRUG_REPORT = f"""
WITH drugs AS (
    SELECT drug_name, count(*) AS claims, sum(revenue) AS part, avg(revenue) AS mean,
           nullif(sum(sum(revenue)) OVER (), 0) AS whole
    FROM ({_PAID}) GROUP BY drug_name
)
SELECT drug_name, claims AS total_claims, part::BIGINT AS total_revenue, mean AS avg_revenue,
       sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // (2 * abs(whole))) / 100
           AS contribution_pct,
       (rank() OVER (ORDER BY part DESC NULLS LAST))::INT AS rank
FROM drugs
"""

REVENUE_TOTALS = f"""
SELECT count(*) AS total_claims, sum(revenue)::BIGINT AS total_revenue, avg(revenue) AS avg_revenue
FROM ({_PAID})
"""

ONCOLOGY_SPLIT = f"""
SELECT oncology_flag, sum(revenue)::BIGINT AS total_revenue FROM ({_PAID}) GROUP BY ALL
"""

STATUS_SHARE = f"""
WITH latest AS ({LATEST_CLAIMS})
SELECT payment_status, 100 * count(*) / (SELECT count(*) FROM latest) AS pct
FROM latest GROUP BY payment_status
"""

AVERAGE_PRICE = f"""
SELECT drug_name,
       sign(sum(price)) * ((200 * abs(sum(price)) + count(price)) // nullif(2 * count(price), 0))
           / 100 AS avg_price
FROM ({_PAID}) GROUP BY drug_name
"""

TOP_HOSPITALS = f"""
SELECT hospital_id, sum(revenue)::BIGINT AS revenue FROM ({_PAID})
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 5
"""

TOP_PATIENTS = f"""
SELECT patient_id, sum(revenue)::BIGINT AS total_spend FROM ({_PAID})
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 10
"""

MONTHLY_TREND = f"""
SELECT date_trunc('month', claim_date)::DATE AS month, count(*) AS claims,
       sum(revenue)::BIGINT AS revenue
FROM ({_PAID}) GROUP BY 1 ORDER BY 1
"""

RESUBMISSION_OUTCOMES = """
WITH rejections AS (
    SELECT claim_id, min(claim_date) AS rejected_on FROM raw_claims
    WHERE payment_status = 'REJECTED' AND claim_id IS NOT NULL AND claim_date IS NOT NULL
    GROUP BY ALL
), waits AS (
    SELECT r.claim_id, rejected_on, min(p.claim_date) - rejected_on AS days
    FROM rejections r
    LEFT JOIN raw_claims p
        ON p.claim_id = r.claim_id AND p.payment_status = 'PAID' AND p.claim_date > rejected_on
    GROUP BY 1, 2
)
SELECT date_trunc('month', rejected_on)::DATE AS month, count(*) AS rejected_claims,
       count(days) AS recovered_claims, count(days) / count(*) AS recovery_rate,
       avg(days) AS avg_days_to_payment
FROM waits GROUP BY 1
"""

UNMATCHED_CLAIMS = (
    f"SELECT * FROM ({ENRICHED_CLAIMS}) WHERE drug_name IS NULL OR disease_name IS NULL"
)

UNPAID_CLAIMS = f"SELECT * FROM ({ENRICHED_CLAIMS}) WHERE payment_status <> 'PAID'"

RECONCILIATION = f"""
WITH sizes AS (
    SELECT count(*) AS bronze,
           (SELECT count(*) FROM ({LATEST_CLAIMS})) AS fact,
           (SELECT count(*) FROM ({_PAID})) AS paid,
           (SELECT count(*) FROM ({UNMATCHED_CLAIMS})) AS orphans,
           (SELECT count(*) FROM ({_PAID}) WHERE payment_status <> 'PAID') AS unpaid,
           count(*) - count(DISTINCT claim_id) AS duplicate_count
    FROM raw_claims
)
SELECT *, 100 * (bronze - paid) / nullif(bronze, 0) AS data_loss_pct FROM sizes
"""

REVENUE_LEAKAGE = f"""
WITH active AS (SELECT drug_code FROM drug_master WHERE active_flag = 1), judged AS (
    SELECT quantity * price AS billed,
           CASE WHEN upper(trim(payment_status, ' ')) IS DISTINCT FROM 'PAID' THEN 'NOT_PAID'
                WHEN drug_code IN (FROM active) THEN
                    CASE WHEN payment_status <> 'PAID' THEN 'MISSPELT_STATUS'
                         WHEN price IS NULL THEN 'NO_PRICE'
                         ELSE 'EARNED'
                    END
                WHEN drug_code IN (SELECT drug_code FROM drug_master) THEN 'INACTIVE_DRUG'
                WHEN upper(trim(drug_code, ' ')) IN (SELECT upper(trim(drug_code, ' ')) FROM active)
                    THEN 'MISSPELT_DRUG_CODE'
                ELSE 'UNKNOWN_DRUG'
           END AS outcome
    FROM ({LATEST_CLAIMS})
)
SELECT outcome, count(*) AS claims, sum(billed)::BIGINT AS billed FROM judged GROUP BY ALL
"""
