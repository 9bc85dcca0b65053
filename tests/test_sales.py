"""Sales tests: hand-computed results, warehouse layers, keyed landing and partition layout."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq

from rxmill.plans.sales import checks, jobs, landing, layers, queries, reports, sql
from rxmill.sources.landing import LandingZone
from rxmill.sources.tables import RAW_SALES
from rxmill.sources.warehouse import Warehouse
from tests.support import brute_force
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.support.faults import inject_failure_before
from tests.support.tables import make_df

DEFAULT_SALE = {
    "patient_id": "p",
    "drug_name": "d",
    "txn_date": date(2024, 1, 15),
    "region": "r",
    "sales_value": Decimal(10),
}


def make_sales_df(spark, *overrides):
    return make_df(
        spark, RAW_SALES, [DEFAULT_SALE | override for override in overrides]
    )


def test_null_percentages_are_relative_to_total_null_count(spark):
    sales_df = make_sales_df(
        spark, *[{"region": None}] * 3, {"sales_value": None}, {"drug_name": ""}
    )
    assert_same_rows(
        checks.nulls(sales_df), [("region", 3, 75.0), ("sales_value", 1, 25.0)]
    )


def test_trends_skip_months_without_sales(spark):
    sales_by_month = {1: 10, 2: 20, 6: 60}
    overrides = [
        {"txn_date": date(2024, m, 9), "sales_value": Decimal(v)}
        for m, v in sales_by_month.items()
    ]
    rolling_df = layers.rolling_metrics(
        layers.build_monthly_fact(make_sales_df(spark, *overrides))
    )
    report_df = reports.monthly_kpis(rolling_df).select(
        "r3m", "ytd_sales", "mom_growth"
    )
    assert sorted(collect_rows(report_df)) == [
        (10.0, 90, None),
        (15.0, 90, 1.0),
        (30.0, 90, 2.0),
    ]
    running_ytd_df = reports.monthly_kpis(rolling_df, running_ytd=True).select(
        "ytd_sales"
    )
    assert sorted(collect_rows(running_ytd_df)) == [(10,), (30,), (90,)]


def test_business_view_fans_out_per_provider_but_portfolio_does_not(spark):
    clean_df = layers.clean_sales(
        make_sales_df(spark, {"npi": "1"}, {"npi": "2"}, {"npi": None})
    )
    monthly_df = layers.build_monthly_fact(clean_df)
    business_view_df = reports.business_view(
        layers.rolling_metrics(monthly_df), layers.build_provider_fact(clean_df), [" d"]
    )
    assert (
        collect_rows(business_view_df.select("drug_type", "total_sales"))
        == [("TARGET", 30)] * 3
    )
    portfolio_df = reports.portfolio(monthly_df, []).select("drug_type", "total_sales")
    assert collect_rows(portfolio_df) == [("COMPETITOR", 30)]


def test_iterated_outliers_match_exact_arithmetic(spark, data_dir):
    sales_by_drug = defaultdict(list)
    non_null_sql = f"SELECT drug_name, sales_value FROM ({sql.CLEAN_SALES}) WHERE sales_value IS NOT NULL"
    for drug, value in collect_rows(run_sql(non_null_sql, data_dir)):
        sales_by_drug[drug].append(value)
    expected = [
        (drug, *brute_force.clip(amounts)) for drug, amounts in sales_by_drug.items()
    ]
    assert_same_rows(queries.sales_outliers_iterated(spark, data_dir), expected)


def test_rerun_after_failure_overwrites_all_layers(
    spark, small_dir, awkward_dir, tmp_path
):
    with inject_failure_before(
        Warehouse, "write", lambda _, name, df: name == "fact.monthly_sales"
    ):
        jobs.sales_kpi_job(spark, small_dir, str(tmp_path))
    jobs.sales_kpi_job(spark, awkward_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    for table, expected_sql in {
        "ldg.raw_sales": "FROM raw_sales",
        "ldg.daily_totals": sql.DAILY_TOTALS,
        "stg.clean_sales": sql.CLEAN_SALES,
        "stg.qc_nulls": sql.NULL_PROFILE,
        "stg.qc_duplicates": sql.DUPLICATE_KEYS,
        "stg.qc_negatives": sql.NEGATIVE_ROWS,
        "stg.qc_outliers": sql.OUTLIERS,
        "stg.qc_missing_npi": sql.MISSING_NPI,
        "stg.qc_region_coverage": sql.LOW_VOLUME_REGIONS,
        "fact.monthly_sales": sql.MONTHLY_TOTALS,
        "fact.provider_sales": sql.PROVIDER_RANKS,
        "int.rolling_metrics": sql.ROLLING_METRICS,
        "bus.business_view": sql.BUSINESS_VIEW,
        "bus.portfolio": sql.PORTFOLIO,
        "rpt.monthly_sales_kpis": sql.MONTHLY_KPIS,
    }.items():
        assert_matches_sql(warehouse.read(table), expected_sql, awkward_dir)
    master_dfs = (
        warehouse.read(f"mdm.{name}") for name in ("drugs", "regions", "providers")
    )
    assert_matches_sql(reports.master_lists(*master_dfs), sql.MASTER_LISTS, awkward_dir)


def test_landing_enforces_unique_keys_across_loads_and_is_idempotent(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path), RAW_SALES)
    first_df = make_sales_df(
        spark, {"npi": "2"}, {"npi": "2"}, {"npi": "0" * 21}, {"txn_date": None}
    )
    second_df = make_sales_df(
        spark, {"npi": "1"}, {"npi": "3", "patient_id": "P"}
    ).drop("trx")
    for batch_df in (first_df, second_df, first_df.repartition(3)):
        landing.load_sales(zone, batch_df)
    assert_same_rows(
        landing.read_dispositions(zone).select("npi", "trx", "disposition"),
        [
            ("2", None, "LOADED"),
            ("2", None, "DUPLICATE_KEY"),
            ("0" * 21, None, "TOO_LONG"),
            (None, None, "NULL_KEY"),
            ("1", Decimal("0.00"), "DUPLICATE_KEY"),
            ("3", Decimal("0.00"), "LOADED"),
        ],
    )


def test_layout_sorts_within_files_and_prunes_month_partitions(
    spark, small_dir, awkward_dir, tmp_path
):
    layout = jobs.open_sales_layout(spark, str(tmp_path))
    layout.write(RAW_SALES.read(spark, awkward_dir))
    layout.write(RAW_SALES.read(spark, small_dir))
    assert_matches_sql(layout.read().drop("month"), "FROM raw_sales", small_dir)

    for path in tmp_path.glob("month=*/*.parquet"):
        sort_keys = pq.ParquetFile(path).read(["txn_date", "drug_name"])
        assert sort_keys == sort_keys.sort_by(
            [("txn_date", "ascending"), ("drug_name", "ascending")]
        )
        if path.parent.name not in ("month=2023-02-01", "month=2023-03-01"):
            path.write_text("made unreadable for the test")
    expected_sql = "FROM raw_sales WHERE txn_date BETWEEN '2023-02-10' AND '2023-03-05'"
    actual_df = layout.read_between(date(2023, 2, 10), date(2023, 3, 5))
    assert_matches_sql(actual_df.drop("month"), expected_sql, small_dir)
