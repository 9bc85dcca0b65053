"""Drug uptake and utilization by geography and provider specialty."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions.dates import month_start
from rxmill.functions.numbers import growth_rate, ratio
from rxmill.operators.joins import join_null_safe
from rxmill.operators.trends import cumulative_sum, time_series_window, prior_year_value
from rxmill.plans.oncology.layers import THERAPY_KEY, with_geography, with_payer_type
from rxmill.plans.oncology.measures import claim_counts_by_payer, payer_mix


def yearly_patient_growth(fills: DataFrame, geography: DataFrame) -> DataFrame:
    """Compute year-over-year growth in unique patients per drug, state and month."""
    prior_year_patients = prior_year_value(
        "unique_patients", ["drug_name", "state"], "month"
    )
    return (
        with_geography(fills, geography)
        .groupBy(month_start("fill_date").alias("month"), "drug_name", "state")
        .agg(F.count_distinct("patient_id").alias("unique_patients"))
        .withColumn("prior_year_patients", prior_year_patients)
        .withColumn(
            "yoy_patient_growth", growth_rate("unique_patients", "prior_year_patients")
        )
    )


def provider_adoption(fills: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute first-time prescribers and cumulative adoption rate per drug, specialty and month."""
    adoptions = (
        fills.groupBy("provider_id", "drug_name")
        .agg(month_start(F.min("fill_date")).alias("month"))
        .join(providers, "provider_id")
        .groupBy("drug_name", "specialty", "month")
        .agg(F.count("*").alias("new_adopters"))
    )
    monthly_window = time_series_window(["drug_name", "specialty"], "month")
    return (
        join_null_safe(adoptions, providers.groupBy("specialty").count(), ["specialty"])
        .withColumn("total_adopters", cumulative_sum("new_adopters", monthly_window))
        .withColumn("adoption_rate", ratio("total_adopters", "count"))
        .drop("count")
    )


def state_utilization(
    claims: DataFrame, geography: DataFrame, payers: DataFrame
) -> DataFrame:
    """Roll up claims, patients, cost and payer mix per drug at state, region and national level.

    A patient seen in several states is counted once per region and once nationally. This makes
    all counts additive, so the claims do not need to be replicated for each ``level``.
    """
    state_keys = ["drug_name", "region", "state"]
    region_keys = ["drug_name", "region"]
    national_keys = ["drug_name"]
    window = Window.partitionBy(*THERAPY_KEY).orderBy("region")

    def select_by_level(
        state_value: Column | str,
        region_value: Column | str,
        national_value: Column | str,
    ) -> Column:
        return (
            F.when(F.grouping("region") == 1, national_value)
            .when(F.grouping("state") == 1, region_value)
            .otherwise(state_value)
        )

    row_num = F.col("place")
    patient_counts = (
        F.count("*"),
        F.count_if(row_num == F.col("first_in_region")),
        F.count_if(row_num == 1),
    )
    report = (
        with_geography(with_payer_type(claims, payers), geography)
        .groupBy(*state_keys, "patient_id")
        .agg(
            F.count("*").alias("claims"),
            F.sum("cost").alias("cost"),
            *claim_counts_by_payer(),
        )
        .withColumns(
            {
                "place": F.row_number().over(window),
                "first_in_region": F.rank().over(window),
            }
        )
        .groupingSets([state_keys, region_keys, national_keys], *state_keys)
        .agg(
            select_by_level("state", "region", "national").alias("level"),
            F.sum("claims").alias("total_claims"),
            select_by_level(*patient_counts).alias("unique_patients"),
            F.sum("cost").cast("decimal(28,2)").alias("total_cost"),
            *payer_mix(),
        )
    )
    return report.select("level", *report.drop("level").columns)
