"""DuckDB SQL equivalents of the constraint checks, over views named after the input tables."""


def _rule(
    table: str, rule: str, column: str, count_expr: str, where: str = "true"
) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name,
           {count_expr} AS violations
    FROM {table} WHERE {where}
    """


def _unique_rule(table: str, key: str) -> str:
    duplicate_count = f"count(*) - count(DISTINCT ({key}))"
    return _rule(
        table, "unique", key, duplicate_count, f"COLUMNS({key.split(',')}) IS NOT NULL"
    )


def _table_rules(table: str, key: str, **max_lengths: int) -> str:
    not_null_rules = (
        _rule(table, "not_null", name, "count(*)", f"{name} IS NULL")
        for name in key.split(",")
    )
    max_length_rules = (
        _rule(table, "max_length", name, "count(*)", f"length({name}) > {limit}")
        for name, limit in max_lengths.items()
    )
    return "UNION ALL".join(
        [_unique_rule(table, key), *not_null_rules, *max_length_rules]
    )


LANDING_VIOLATIONS = "UNION ALL".join(
    [
        _table_rules(
            "raw_sales",
            "patient_id,txn_date,drug_name",
            patient_id=50,
            drug_name=100,
            npi=20,
            region=50,
        ),
        _table_rules("raw_claims_rx", "claim_id", drug_ndc=20, service_code=20),
        _unique_rule("drug_mdm", "ndc_code"),
    ]
)

MASTER_VIOLATIONS = "UNION ALL".join(
    [
        _table_rules("drug_mdm", "drug_id", drug_name=100, brand_name=100, ndc_code=20),
        _table_rules("payer_mdm", "payer_id", payer_name=100, payer_type=50),
        _table_rules(
            "provider_mdm", "provider_id", provider_name=255, specialty=50, state=20
        ),
        _table_rules("geography_mdm", "provider_id", state=50, region=50),
    ]
)
