"""Provider reports expressible in SQL, run against DuckDB views named after the input tables."""

MASTER_DATA_ISSUES = """
WITH claimed AS (
    SELECT provider_id, count(*) AS claims FROM raw_claims_rx
    WHERE provider_id IS NOT NULL GROUP BY ALL
), everyone AS (
    SELECT provider_id FROM claimed
    UNION SELECT provider_id FROM provider_mdm
    UNION SELECT provider_id FROM geography_mdm
), issues AS (
    SELECT provider_id, 'NOT_IN_MASTER' AS issue
    FROM everyone ANTI JOIN provider_mdm USING (provider_id)
    UNION ALL
    SELECT provider_id, 'NO_GEOGRAPHY' FROM everyone ANTI JOIN geography_mdm USING (provider_id)
    UNION ALL
    SELECT provider_id, 'NO_CLAIMS' FROM everyone ANTI JOIN claimed USING (provider_id)
    UNION ALL
    SELECT provider_id, 'STATE_CONFLICT'
    FROM provider_mdm p JOIN geography_mdm g USING (provider_id)
    WHERE upper(trim(p.state, ' ')) <> upper(trim(g.state, ' '))
)
SELECT provider_id, issue, coalesce(claims, 0) AS claims
FROM issues LEFT JOIN claimed USING (provider_id)
"""
