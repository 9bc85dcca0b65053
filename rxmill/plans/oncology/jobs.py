"""Idempotent oncology jobs that write their output tables to storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxmill.operators.skew import tasks_sized_for
from rxmill.plans.oncology import corrections, kpi, layers, measures, sketches
from rxmill.plans.oncology.landing import ClaimsLanding
from rxmill.plans.oncology.switching import (
    COMPETITOR_DRUGS,
    TARGET_DRUG,
    Market,
    switch_flags,
)
from rxmill.sources.scratch import scratch_path
from rxmill.sources.tables import (
    DRUG_MDM,
    GEOGRAPHY_MDM,
    PAYER_MDM,
    PROVIDER_MDM,
    RAW_CLAIMS_RX,
    Table,
)
from rxmill.sources.warehouse import Warehouse


def _write_master_tables(
    warehouse: Warehouse, data_dir: str, *masters: Table
) -> list[DataFrame]:
    warehouse.create_layers("mdm")
    tables = {
        f"mdm.{master.name}": master.read(warehouse.spark, data_dir)
        for master in masters
    }
    return list(warehouse.write_all(tables).values())


def write_fact_tables(
    warehouse: Warehouse, raw_claims: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Write the staging and fact layers from landed claims and return the claims fact table."""
    warehouse.create_layers("stg", "fact")
    cleaned_claims = warehouse.write(
        "stg.clean_claims", layers.clean_claims(raw_claims)
    )
    with tasks_sized_for(cleaned_claims):
        mapped_claims = warehouse.write_all(
            {
                "stg.mapped_claims": layers.map_drugs(cleaned_claims, drugs),
                "stg.repeated_claims": layers.repeated_claims(cleaned_claims),
            }
        )["stg.mapped_claims"]
        return warehouse.write_all(
            {
                "fact.claims": layers.build_claims_fact(mapped_claims),
                "fact.patients": layers.build_patient_fact(mapped_claims),
            }
        )["fact.claims"]


def onc_landing_job(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str,
    has_created_at: bool = True,
    splittable: bool = False,
) -> DataFrame:
    """Ingest new pharmacy claim CSV files from ``inbox_dir`` and return the full load log."""
    landing = ClaimsLanding(spark, output_dir)
    landing.load(inbox_dir, has_created_at, splittable)
    return landing.log.read()


def onc_corrections_merge(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected claims and return the table, with one row per claim."""
    table = corrections.open_current_claims(
        spark, table_dir or scratch_path(spark, "claims")
    )
    corrections.merge_by_load_year(table, RAW_CLAIMS_RX.read(spark, data_dir))
    return table.read()


def onc_claims_fact_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_prefix: str | None = None,
) -> DataFrame:
    """Clean and map landed claims, flag each as new or refill, and return the stored fact table."""
    warehouse = Warehouse(spark, output_dir, catalog_prefix)
    return write_fact_tables(
        warehouse, RAW_CLAIMS_RX.read(spark, data_dir), DRUG_MDM.read(spark, data_dir)
    )


def onc_monthly_kpi_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = TARGET_DRUG,
    competitors: Sequence[str] = COMPETITOR_DRUGS,
    catalog_prefix: str | None = None,
) -> DataFrame:
    """Build every oncology layer and return the stored monthly report per drug and state."""
    market = Market(target, competitors)
    warehouse = Warehouse(spark, output_dir, catalog_prefix)
    drugs, payers, geography, providers = _write_master_tables(
        warehouse, data_dir, DRUG_MDM, PAYER_MDM, GEOGRAPHY_MDM, PROVIDER_MDM
    )
    claims_fact = write_fact_tables(
        warehouse, RAW_CLAIMS_RX.read(spark, data_dir), drugs
    )

    warehouse.create_layers("int", "bus", "rpt")
    with tasks_sized_for(claims_fact):
        warehouse.write_all(
            {
                "int.rolling_claims": measures.rolling_claims(claims_fact),
                "int.adherence_persistence": measures.compute_adherence(claims_fact),
                "bus.switch_flags": switch_flags(claims_fact, market),
            }
        )
        report = kpi.monthly_report(claims_fact, payers, geography, providers, market)
        return warehouse.write("rpt.monthly_kpis", report)


def onc_weekly_kpi_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = TARGET_DRUG,
    competitors: Sequence[str] = COMPETITOR_DRUGS,
    catalog_prefix: str | None = None,
) -> DataFrame:
    """Build the weekly report per drug from landed claims and return the stored table.

    Claims are cleaned and mapped on the fly, so a weekly run does not rewrite the large tables.
    """
    cleaned_claims = layers.clean_claims(RAW_CLAIMS_RX.read(spark, data_dir))
    mapped_claims = layers.map_drugs(cleaned_claims, DRUG_MDM.read(spark, data_dir))
    report = kpi.weekly_report(mapped_claims, Market(target, competitors))
    warehouse = Warehouse(spark, output_dir, catalog_prefix)
    warehouse.create_layers("rpt")
    return warehouse.write("rpt.weekly_kpis", report)


def approx_rolling_unique_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per drug and month, then estimate unique patients over 1, 3 and 6 months."""
    cleaned_claims = layers.clean_claims(RAW_CLAIMS_RX.read(spark, data_dir))
    monthly_sketches = sketches.build_monthly_patient_sketches(
        layers.build_fills(cleaned_claims, DRUG_MDM.read(spark, data_dir))
    )
    stored_sketches = Warehouse(spark, output_dir).write(
        "int.monthly_patient_sketches", monthly_sketches
    )
    return sketches.estimate_rolling_patients(stored_sketches, windows=(1, 3, 6))
