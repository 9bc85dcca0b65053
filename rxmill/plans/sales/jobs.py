"""Idempotent jobs that build and write the sales tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxmill.operators.quality import count_findings
from rxmill.plans.sales import landing, layers, reports
from rxmill.plans.sales.checks import CHECKS
from rxmill.plans.sales.layers import TARGET_DRUGS
from rxmill.sources.landing import LandingZone
from rxmill.sources.layout import MonthlyLayout
from rxmill.sources.scratch import scratch_path
from rxmill.sources.tables import RAW_SALES
from rxmill.sources.warehouse import Warehouse


def _quality_tables(sales: DataFrame) -> dict[str, DataFrame]:
    return {f"stg.qc_{name}": check(sales) for name, check in CHECKS.items()}


def _master_tables(sales: DataFrame, targets: Sequence[str]) -> dict[str, DataFrame]:
    return {
        "mdm.drugs": layers.drug_master(sales, targets),
        "mdm.regions": layers.build_region_master(sales),
        "mdm.providers": layers.build_provider_master(sales),
    }


def open_sales_layout(spark: SparkSession, path: str) -> MonthlyLayout:
    """Return the raw sales storage layout optimized for date and drug filters."""
    return MonthlyLayout(spark, path, RAW_SALES, "txn_date", then_by=["drug_name"])


def sales_keyed_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw sales that satisfy the table constraints, quarantine the rest, and return both."""
    zone = LandingZone(spark, output_dir or scratch_path(spark, "sales"), RAW_SALES)
    # Read with the files' own schema, since defaults apply only to missing columns.
    landing.load_sales(zone, spark.read.parquet(RAW_SALES.path(data_dir)))
    return landing.read_dispositions(zone)


def sales_date_drug_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write raw sales partitioned by month and sorted by date and drug, and return an inventory."""
    layout = open_sales_layout(
        spark, Warehouse(spark, output_dir).path("ldg.sales_by_month")
    )
    layout.write(RAW_SALES.read(spark, data_dir))
    return reports.inventory(layout.read())


def sales_quality_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_prefix: str | None = None,
) -> DataFrame:
    """Stage the sales, write the findings of the six quality checks, and return their counts."""
    warehouse = Warehouse(spark, output_dir, catalog_prefix)
    warehouse.create_layers("stg")
    sales = warehouse.write(
        "stg.clean_sales", layers.clean_sales(RAW_SALES.read(spark, data_dir))
    )
    findings = warehouse.write_all(_quality_tables(sales))
    return count_findings(dict(zip(CHECKS, findings.values(), strict=True)))


def sales_master_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Sequence[str] = TARGET_DRUGS,
    catalog_prefix: str | None = None,
) -> DataFrame:
    """Build and write the drug, region and provider masters, and return them as one DataFrame."""
    warehouse = Warehouse(spark, output_dir, catalog_prefix)
    warehouse.create_layers("mdm")
    sales = layers.clean_sales(RAW_SALES.read(spark, data_dir))
    return reports.master_lists(
        *warehouse.write_all(_master_tables(sales, targets)).values()
    )


def sales_kpi_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Sequence[str] = TARGET_DRUGS,
    catalog_prefix: str | None = None,
) -> DataFrame:
    """Build and write every sales layer, and return the monthly volume, share and growth KPIs."""
    warehouse = Warehouse(spark, output_dir, catalog_prefix)
    warehouse.create_layers("ldg", "stg", "fact", "int", "mdm", "bus", "rpt")
    raw = warehouse.write("ldg.raw_sales", RAW_SALES.read(spark, data_dir))
    sales = warehouse.write_all(
        {
            "ldg.daily_totals": layers.daily_totals(raw),
            "stg.clean_sales": layers.clean_sales(raw),
        }
    )["stg.clean_sales"]
    facts = warehouse.write_all(
        {
            "fact.monthly_sales": layers.build_monthly_fact(sales),
            "fact.provider_sales": layers.build_provider_fact(sales),
            **_quality_tables(sales),
        }
    )
    monthly_fact = facts["fact.monthly_sales"]
    provider_fact = facts["fact.provider_sales"]
    # The provider fact covers every drug, region and provider in far fewer rows than the sales.
    rolling_metrics = warehouse.write_all(
        {
            "int.rolling_metrics": layers.rolling_metrics(monthly_fact),
            **_master_tables(provider_fact, targets),
        }
    )["int.rolling_metrics"]
    return warehouse.write_all(
        {
            "bus.business_view": reports.business_view(
                rolling_metrics, provider_fact, targets
            ),
            "bus.portfolio": reports.portfolio(monthly_fact, targets),
            "rpt.monthly_sales_kpis": reports.monthly_kpis(rolling_metrics),
        }
    )["rpt.monthly_sales_kpis"]
