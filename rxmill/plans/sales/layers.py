"""Transformations from raw sales to fact and master tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions.dates import month_start
from rxmill.functions.text import normalize_text
from rxmill.operators.firsts import ascending_nulls_last
from rxmill.operators.ordered import with_ranks
from rxmill.operators.trends import cumulative_sum, moving_mean, time_series_window
from rxmill.sources.scratch import checkpoint

# Default list of the company's own drugs. All others are competitors.
TARGET_DRUGS = ("QUELVATRA", "OMBRIXEL")

# Maps each total column to the measure it sums.
TOTALS = {
    "total_trx": "trx",
    "total_nrx": "nrx",
    "total_cbnrx": "cbnrx",
    "total_sales": "sales_value",
}

# Grouping key for trends and provider rankings.
TERRITORY_KEY = ["drug_name", "region"]

_TEXT_COLUMNS = ("patient_id", "drug_name", "npi", "region")


def _totals() -> list[Column]:
    return [F.sum(measure).alias(total) for total, measure in TOTALS.items()]


def is_target(targets: Sequence[str]) -> Column:
    """Check whether a cleaned ``drug_name`` matches any of the normalized target names."""
    return F.col("drug_name").isin([normalize_text(F.lit(name)) for name in targets])


def clean_sales(raw: DataFrame) -> DataFrame:
    """Trim and uppercase the text columns, keeping all rows."""
    return raw.withColumns({name: normalize_text(name) for name in _TEXT_COLUMNS})


def daily_totals(raw: DataFrame) -> DataFrame:
    """Aggregate totals by day, drug and region."""
    return raw.groupBy("txn_date", *TERRITORY_KEY).agg(*_totals())


def build_monthly_fact(sales: DataFrame) -> DataFrame:
    """Aggregate totals by month, drug and region. Also supports streaming DataFrames."""
    return sales.groupBy(month_start("txn_date").alias("month"), *TERRITORY_KEY).agg(
        *_totals()
    )


def build_provider_fact(sales: DataFrame) -> DataFrame:
    """Sum prescriptions per provider, ranked by volume and by sales within each drug and region."""
    volumes = (
        F.sum(name).alias(f"provider_{name}") for name in ("trx", "nrx", "cbnrx")
    )
    totals = sales.groupBy("npi", *TERRITORY_KEY).agg(
        *volumes, F.sum("sales_value").alias("sales")
    )
    return with_ranks(
        checkpoint(totals),
        TERRITORY_KEY,
        ranks={"rank_trx": "provider_trx"},
        row_numbers={
            "rank_sales": [F.desc_nulls_last("sales"), *ascending_nulls_last("npi")]
        },
    ).select(*totals.drop("sales").columns, "rank_trx", "rank_sales")


def rolling_metrics(monthly_fact: DataFrame) -> DataFrame:
    """Add moving average sales over the last 3 and 6 observed months, and calendar-year totals.

    ``ytd`` is the full-year total repeated on every month; ``ytd_running`` is the running total.
    """
    monthly_window = time_series_window(TERRITORY_KEY, "month")
    year_keys = [*TERRITORY_KEY, F.year("month")]
    return monthly_fact.withColumns(
        {
            "r3m": moving_mean("total_sales", monthly_window, 3),
            "r6m": moving_mean("total_sales", monthly_window, 6),
        }
    ).withColumns(
        {
            "ytd": F.sum("total_sales").over(Window.partitionBy(*year_keys)),
            "ytd_running": cumulative_sum(
                "total_sales", time_series_window(year_keys, "month")
            ),
        }
    )


def drug_master(sales: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return the distinct drugs in the sales data, with their ``drug_type``."""
    drug_type = F.when(is_target(targets), "TARGET").otherwise("COMPETITOR")
    return sales.select("drug_name").distinct().withColumn("drug_type", drug_type)


def build_region_master(sales: DataFrame) -> DataFrame:
    """Return the distinct regions in the sales data."""
    return sales.select("region").distinct()


def build_provider_master(sales: DataFrame) -> DataFrame:
    """Return the distinct provider NPIs in the sales data."""
    return sales.select("npi").distinct()
