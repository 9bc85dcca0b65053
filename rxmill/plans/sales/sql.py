"""DuckDB SQL equivalents of the sales queries, run against views named after the input tables."""

from rxmill.plans.oncology.sql import FILLS

CLEAN_SALES = """
SELECT * REPLACE (
    upper(trim(patient_id, ' ')) AS patient_id, upper(trim(drug_name, ' ')) AS drug_name,
    upper(trim(npi, ' ')) AS npi, upper(trim(region, ' ')) AS region
)
FROM raw_sales
"""

_TOTALS = """
sum(trx)::DECIMAL(20, 2) AS total_trx, sum(nrx)::DECIMAL(20, 2) AS total_nrx,
sum(cbnrx)::DECIMAL(20, 2) AS total_cbnrx, sum(sales_value)::DECIMAL(22, 2) AS total_sales
"""

_IS_TARGET = "drug_name IN ('QUELVATRA', 'OMBRIXEL')"

_DRUG_TYPE = (
    f"CASE {_IS_TARGET} WHEN true THEN 'TARGET' WHEN false THEN 'COMPETITOR' END"
)

DAILY_TOTALS = (
    f"SELECT txn_date, drug_name, region, {_TOTALS} FROM raw_sales GROUP BY ALL"
)

DISPOSITIONS = """
WITH screened AS (
    SELECT *,
           CASE WHEN patient_id IS NULL OR txn_date IS NULL OR drug_name IS NULL THEN 'NULL_KEY'
                WHEN length(patient_id) > 50 OR length(drug_name) > 100 OR length(npi) > 20
                     OR length(region) > 50 THEN 'TOO_LONG'
           END AS fault
    FROM raw_sales
)
SELECT * EXCLUDE (fault),
       coalesce(fault, if(row_number() OVER copies = 1, 'LOADED', 'DUPLICATE_KEY')) AS disposition
FROM screened
WINDOW copies AS (
    PARTITION BY patient_id, txn_date, drug_name, fault
    ORDER BY trx, nrx, cbnrx, sales_value, npi, region
)
"""

INVENTORY = """
SELECT date_trunc('month', txn_date)::DATE AS month, drug_name, count(*) AS row_count,
       min(txn_date) AS first_date, max(txn_date) AS last_date,
       sum(sales_value)::DECIMAL(22, 2) AS total_sales
FROM raw_sales GROUP BY ALL
"""

NULL_PROFILE = """
WITH counts AS (
    SELECT count(*) - count(COLUMNS(*))
    FROM (SELECT patient_id, drug_name, sales_value, region, txn_date FROM raw_sales)
), fields AS (
    SELECT *, sum(null_count) OVER () AS total
    FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME field VALUE null_count)
)
SELECT field, null_count, (20000 * null_count + total) // (2 * total) / 100 AS pct_null
FROM fields WHERE null_count > 0
"""

DUPLICATE_KEYS = f"""
SELECT patient_id, txn_date, drug_name, count(*) AS dup_count FROM ({CLEAN_SALES})
GROUP BY ALL HAVING dup_count > 1
"""

NEGATIVE_ROWS = (
    f"SELECT * FROM ({CLEAN_SALES}) WHERE least(trx, nrx, cbnrx, sales_value) < 0"
)

# For n values with sum s and sum of squares q, a value c deviates from the mean by (n*c - s) / n and
# the sample variance is (n*q - s*s) / (n * (n - 1)), so the comparison can use integer arithmetic.
OUTLIERS = f"""
WITH cents AS (
    SELECT *, (sales_value * 100)::HUGEINT AS c FROM ({CLEAN_SALES})
), sums AS (
    SELECT *, count(c) OVER drug AS n, sum(c) OVER drug AS s, sum(c * c) OVER drug AS q
    FROM cents WINDOW drug AS (PARTITION BY drug_name)
)
SELECT * EXCLUDE (c, n, s, q), (n * c - s) / n / sqrt((n * q - s * s) / (n * (n - 1))) AS z_score
FROM sums WHERE (n * c - s) * (n * c - s) * (n - 1) > 9 * n * (n * q - s * s)
"""

MISSING_NPI = f"SELECT * FROM ({CLEAN_SALES}) WHERE npi IS NULL"

LOW_VOLUME_REGIONS = f"""
SELECT region, count(*) AS records FROM ({CLEAN_SALES}) GROUP BY ALL HAVING records < 10
"""

QUALITY_SUMMARY = f"""
SELECT 'nulls' AS check_name, count(*) AS findings FROM ({NULL_PROFILE})
UNION ALL SELECT 'duplicates', count(*) FROM ({DUPLICATE_KEYS})
UNION ALL SELECT 'negatives', count(*) FROM ({NEGATIVE_ROWS})
UNION ALL SELECT 'outliers', count(*) FROM ({OUTLIERS})
UNION ALL SELECT 'missing_npi', count(*) FROM ({MISSING_NPI})
UNION ALL SELECT 'region_coverage', count(*) FROM ({LOW_VOLUME_REGIONS})
"""

MONTHLY_TOTALS = f"""
SELECT date_trunc('month', txn_date)::DATE AS month, drug_name, region, {_TOTALS}
FROM ({CLEAN_SALES}) GROUP BY ALL
"""

PROVIDER_RANKS = f"""
SELECT npi, drug_name, region, total_trx AS provider_trx, total_nrx AS provider_nrx,
       total_cbnrx AS provider_cbnrx,
       (rank() OVER (territory ORDER BY total_trx DESC NULLS LAST))::INT AS rank_trx,
       (row_number() OVER (territory ORDER BY total_sales DESC NULLS LAST, npi))::INT AS rank_sales
FROM (SELECT npi, drug_name, region, {_TOTALS} FROM ({CLEAN_SALES}) GROUP BY ALL)
WINDOW territory AS (PARTITION BY drug_name, region)
"""

ROLLING_METRICS = f"""
SELECT *, avg(total_sales) OVER (months ROWS 2 PRECEDING) AS r3m,
       avg(total_sales) OVER (months ROWS 5 PRECEDING) AS r6m,
       (sum(total_sales) OVER one_year)::DECIMAL(32, 2) AS ytd,
       (sum(total_sales) OVER (one_year ORDER BY month))::DECIMAL(32, 2) AS ytd_running
FROM ({MONTHLY_TOTALS})
WINDOW months AS (PARTITION BY drug_name, region ORDER BY month),
       one_year AS (PARTITION BY drug_name, region, year(month))
"""

MASTER_LISTS = f"""
WITH clean AS ({CLEAN_SALES})
SELECT 'drug' AS master, drug_name AS member, if({_IS_TARGET}, 'TARGET', 'COMPETITOR') AS drug_type
FROM clean
UNION SELECT 'region', region, NULL FROM clean
UNION SELECT 'provider', npi, NULL FROM clean
"""

BUSINESS_VIEW = f"""
SELECT monthly.* EXCLUDE (ytd_running), {_DRUG_TYPE} AS drug_type, rank_trx, rank_sales
FROM ({ROLLING_METRICS}) monthly LEFT JOIN ({PROVIDER_RANKS}) USING (drug_name, region)
"""

PORTFOLIO = f"""
SELECT drug_name, {_DRUG_TYPE} AS drug_type, total_sales, total_trx, total_nrx, total_cbnrx
FROM (SELECT drug_name, {_TOTALS} FROM ({CLEAN_SALES}) GROUP BY ALL)
"""

MONTHLY_KPIS = f"""
SELECT month, drug_name, region, total_trx AS trx, total_nrx AS nrx, total_cbnrx AS cbnrx,
       total_sales, r3m, r6m, ytd AS ytd_sales,
       total_sales::DOUBLE / nullif(sum(total_sales) OVER market, 0) AS market_share,
       (rank() OVER (market ORDER BY total_sales DESC NULLS LAST))::INT AS rank,
       total_sales::DOUBLE / nullif(lag(total_sales) OVER months, 0) - 1 AS mom_growth
FROM ({ROLLING_METRICS})
WINDOW market AS (PARTITION BY region, month),
       months AS (PARTITION BY drug_name, region ORDER BY month)
"""

CLAIMS_RECONCILIATION = f"""
WITH both_sources AS (
    SELECT upper(trim(drug_name, ' ')) AS drug_name, month, claim_id FROM ({FILLS})
    UNION ALL BY NAME
    SELECT drug_name, date_trunc('month', txn_date)::DATE AS month, trx, true AS is_sale
    FROM ({CLEAN_SALES}) WHERE drug_name IS NOT NULL AND txn_date IS NOT NULL
)
SELECT drug_name, month, count(DISTINCT claim_id) AS claims, sum(trx)::DECIMAL(20, 2) AS total_trx,
       CASE count(is_sale) WHEN 0 THEN 'CLAIMS_ONLY' WHEN count(*) THEN 'SALES_ONLY' ELSE 'BOTH' END
           AS found_in,
       claims / nullif(total_trx, 0)::DOUBLE AS claims_per_trx
FROM both_sources GROUP BY 1, 2
"""

PRESCRIBER_DECILES = f"""
WITH providers AS (
    SELECT npi, sum(trx)::DECIMAL(20, 2) AS provider_trx, (sum(trx) * 100)::HUGEINT AS units,
           sum(if({_IS_TARGET}, trx, 0)) AS target_trx
    FROM ({CLEAN_SALES}) WHERE npi <> '' GROUP BY npi HAVING sum(trx) > 0
), placed AS (
    SELECT *, sum(units) OVER () AS total,
           sum(units) OVER (ORDER BY units DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS above
    FROM providers
)
SELECT npi, provider_trx, (10 - 10 * coalesce(above, 0) // total)::INT AS decile,
       coalesce(target_trx, 0)::DOUBLE / provider_trx AS target_share
FROM placed
"""

PRICE_VOLUME_BRIDGE = f"""
WITH years AS (
    SELECT drug_name, year(txn_date)::INT AS year, sum(trx)::DECIMAL(20, 2) AS trx,
           sum(sales_value)::DECIMAL(22, 2) AS sales
    FROM ({CLEAN_SALES}) WHERE drug_name IS NOT NULL AND txn_date IS NOT NULL GROUP BY ALL
)
SELECT later.*, (later.sales - earlier.sales)::DOUBLE AS sales_change,
       (later.trx - earlier.trx)::DOUBLE / nullif(earlier.trx, 0) * earlier.sales AS volume_effect,
       sales_change - volume_effect AS price_effect
FROM years later
LEFT JOIN years earlier ON earlier.drug_name = later.drug_name AND earlier.year = later.year - 1
"""
