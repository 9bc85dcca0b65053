"""Medical claims jobs that persist their output tables."""

from pyspark.sql import DataFrame, SparkSession

from rxmill.plans.claims import layers, reports
from rxmill.plans.claims.upsert import merge_claims, open_claims_table
from rxmill.sources.tables import DRUG_MASTER, ICD_MASTER, RAW_CLAIMS
from rxmill.sources.warehouse import Warehouse


def claims_revenue_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_prefix: str | None = None,
) -> DataFrame:
    """Build all claims layers and return the persisted report of revenue, share and rank per drug.

    Each table is computed from the persisted upstream table. A rerun overwrites all tables.
    """
    warehouse = Warehouse(spark, output_dir, catalog_prefix)
    warehouse.create_layers("ref", "bronze", "silver", "gold")
    drugs_df, diagnoses_df, raw_df = warehouse.write_all(
        {
            "ref.drug_master": DRUG_MASTER.read(spark, data_dir),
            "ref.icd_master": ICD_MASTER.read(spark, data_dir),
            "bronze.raw_claims": RAW_CLAIMS.read(spark, data_dir),
        }
    ).values()
    staged_df = warehouse.write("silver.staged_claims", layers.stage_claims(raw_df))
    latest_df = warehouse.write(
        "silver.latest_claims", layers.latest_versions(staged_df)
    )
    enriched_df = warehouse.write(
        "silver.enriched_claims",
        layers.enrich_claims(latest_df, drugs_df, diagnoses_df),
    )
    paid_df = layers.with_revenue_totals(layers.paid_claims(enriched_df))
    paid_df = warehouse.write("silver.paid_claims", paid_df)
    return warehouse.write("gold.drug_revenue", reports.drug_report(paid_df))


def claims_merge_job(spark: SparkSession, batch_path: str, table_dir: str) -> DataFrame:
    """Upsert a Parquet batch of raw claims into the latest claims table and return its contents."""
    table = open_claims_table(spark, table_dir)
    merge_claims(table, spark.read.schema(RAW_CLAIMS.schema).parquet(batch_path))
    return table.read()
