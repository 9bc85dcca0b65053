"""DuckDB SQL equivalents of the feed queries, over a view named after the input table."""

RECORDS = """
SELECT nullif(COLUMNS(* EXCLUDE (file_name, delivered_on)), ''), file_name, delivered_on
FROM patient_feed
"""

_INTEGER = "if(text SIMILAR TO '[+-]?[0-9]+', try_cast(text AS INT), NULL)"

_NUMBER = """
if(text SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)', try_cast(text AS DECIMAL(3, 1)), NULL)
"""

_DATE = """
CASE WHEN contains(text, '0000') THEN NULL
     WHEN text SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' THEN try_strptime(text, '%Y-%m-%d')
     WHEN text SIMILAR TO '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}' THEN try_strptime(text, '%m/%d/%Y')
     WHEN text SIMILAR TO '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}' THEN try_strptime(text, '%d-%b-%Y')
END::DATE
"""

# SQL parsing expression for each typed field.
PARSED_FIELDS = {
    field: template.replace("text", f"trim({field}, ' ')")
    for field, template in {
        "age": _INTEGER,
        "treatment_start": _DATE,
        "no_of_patients": _INTEGER,
        "avg_lines_treated": _NUMBER,
        "years_experience": _INTEGER,
    }.items()
}

REJECTED_FIELDS = "UNION ALL".join(f"""
    SELECT delivered_on, file_name, patient_id, '{field}' AS field, {field} AS raw_value
    FROM ({RECORDS}) WHERE trim({field}, ' ') <> '' AND {parsed} IS NULL
    """ for field, parsed in PARSED_FIELDS.items())

DELIVERY_CHANGES = f"""
WITH calendar AS (
    SELECT delivered_on, lead(delivered_on) OVER (ORDER BY delivered_on) AS next_delivery
    FROM patient_feed GROUP BY delivered_on
), treatments AS (
    SELECT delivered_on, patient_id, line_of_therapy,
           list_sort(list(DISTINCT [drug_name, treatment_start, outcome, hcp_id])) AS content
    FROM ({RECORDS}) WHERE patient_id IS NOT NULL AND line_of_therapy IS NOT NULL GROUP BY ALL
), carried AS (
    SELECT next_delivery AS delivered_on, patient_id, line_of_therapy, content AS earlier
    FROM treatments JOIN calendar USING (delivered_on) WHERE next_delivery IS NOT NULL
)
SELECT delivered_on, patient_id, line_of_therapy,
       CASE WHEN earlier IS NULL THEN 'ADDED' WHEN content IS NULL THEN 'REMOVED' ELSE 'CHANGED' END
           AS change_type
FROM treatments FULL JOIN carried USING (delivered_on, patient_id, line_of_therapy)
WHERE content IS DISTINCT FROM earlier
"""

OUTCOME_REPORT = """
WITH newest AS (
    SELECT nullif(upper(trim(COLUMNS(* EXCLUDE (delivered_on)), ' ')), '') FROM patient_feed
    WHERE delivered_on = (SELECT max(delivered_on) FROM patient_feed)
), cells AS (
    SELECT drug_name, line_of_therapy, outcome, count(DISTINCT patient_id) AS patients,
           count(DISTINCT hcp_id) AS providers
    FROM newest WHERE patient_id IS NOT NULL GROUP BY ALL
)
SELECT *, patients / sum(patients) OVER (PARTITION BY drug_name, line_of_therapy) AS outcome_share
FROM cells
"""

PROVIDER_HISTORY = f"""
WITH votes AS (
    SELECT hcp_id, delivered_on, hcp_name, specialty, affiliation_hospital, location,
           count(*) AS records
    FROM ({RECORDS}) WHERE hcp_id IS NOT NULL GROUP BY ALL
), winners AS (
    SELECT DISTINCT ON (hcp_id, delivered_on) *,
           [hcp_name, specialty, affiliation_hospital, location] AS profile
    FROM votes
    ORDER BY hcp_id, delivered_on, records DESC, hcp_name, specialty, affiliation_hospital, location
), runs AS (
    SELECT * FROM winners
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY hcp_id ORDER BY delivered_on)
)
SELECT hcp_id, delivered_on AS valid_from,
       lead(delivered_on) OVER (PARTITION BY hcp_id ORDER BY delivered_on) AS valid_to,
       hcp_name, specialty, affiliation_hospital, location
FROM runs
"""
