"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from rxmill.operators import firsts, graph, joins, ordered
from rxmill.plans.claims import queries as claims
from rxmill.plans.oncology import layers
from rxmill.plans.oncology import queries as oncology
from rxmill.plans.oncology.kpi import monthly_report, weekly_report
from rxmill.plans.oncology.switching import Market
from rxmill.plans.sales import queries as sales
from rxmill.plans.workforce import queries as workforce

NUM_ROWS = 120_000

# Make Spark treat partitions of a few kilobytes like large partitions on a cluster.
MINI_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(rows):
        rows.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        claims.claims_paid_revenue,
        claims.claims_quality_job,
        claims.claims_status_share,
        oncology.onc_kpi_monthly,
        oncology.onc_concurrent_therapy,
        oncology.onc_active_patients_daily,
        oncology.onc_days_covered,
        oncology.approx_drug_patient_overlap,
        sales.sales_business_view,
        sales.sales_outliers,
        workforce.staff_salary_report,
    ],
    ids=lambda query: query.__name__,
)
def test_no_cross_joins_or_python_udfs(spark, small_dir, plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", plan_of(query(spark, small_dir))
    )


def test_claims_are_deduplicated_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of(claims.claims_dedup(spark, small_dir))
    )


def test_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(oncology.onc_rolling_claims(spark, small_dir))
    assert "GreaterThan(quantity,0)" in plan
    assert "cost" not in plan
    assert "ReadSchema: struct<region:string>" in plan_of(
        sales.sales_region_coverage(spark, small_dir)
    )


def test_aggregate_is_broadcast_only_within_threshold(spark, configure, plan_of):
    df = spark.range(10**6).withColumn("key", F.col("id") % 100)
    for threshold, is_broadcast in (("1600", True), ("1599", False)):
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        plan = plan_of(
            joins.with_group_aggregates(df, ["key"], F.sum("id").alias("total"))
        )
        assert ("BroadcastHashJoin" in plan) == is_broadcast


def flagged(rows):
    return firsts.flag_first(rows, ["provider_id"], [F.asc("value")], "is_first")


def followed(rows):
    return ordered.with_next_row(rows, ["provider_id"], [F.asc("value")], ["value"])


def numbered(rows):
    return ordered.with_ranks(rows, ["provider_id"], {}, {"number": [F.asc("value")]})


def totalled(rows):
    return joins.with_group_aggregates(
        rows, ["provider_id"], F.count("*").alias("size")
    )


def looked_up(rows):
    return rows.join(
        joins.materialize_with_size(rows.groupBy("provider_id").count()).for_join(),
        "provider_id",
    )


def located(rows):
    geography_df = rows.sparkSession.range(NUM_ROWS).selectExpr(
        "id - 1 AS provider_id", "id AS state"
    )
    return layers.with_geography(rows, geography_df)


def get_max_partition_share(spark, transform, hot_value):
    """Return the fraction of rows in the largest output partition when a third share one key."""
    is_hot = F.col("id") % 3 == 0
    skewed_df = spark.range(NUM_ROWS, numPartitions=16).select(
        F.when(is_hot, 0).otherwise(F.col("id")).alias("provider_id"),
        F.when(is_hot, hot_value).otherwise(F.xxhash64("id")).alias("value"),
    )
    padded_df = skewed_df.withColumn("text", F.sha2(F.col("value").cast("string"), 512))
    # Hash all columns so that Spark cannot optimise the transform away.
    partition_ids = (
        transform(padded_df)
        .select(F.hash("*"), F.spark_partition_id().alias("task"))
        .toArrow()["task"]
    )
    assert len(partition_ids) == NUM_ROWS
    return max(partition_ids.value_counts().field("counts").to_pylist()) / NUM_ROWS


@pytest.mark.parametrize(
    "step", [flagged, followed, numbered, totalled, looked_up, located]
)
def test_hot_key_is_distributed_across_partitions(spark, configure, step):
    configure(MINI_CLUSTER_CONF)
    assert get_max_partition_share(spark, step, F.xxhash64("id")) < 1 / 7


@pytest.mark.parametrize("step", [flagged, followed])
def test_highly_compressible_duplicates_stay_distributed(spark, configure, step):
    configure({"spark.sql.shuffle.partitions": "32"})
    assert get_max_partition_share(spark, step, F.lit(0)) < 1 / 7


def test_monthly_report_handles_hot_provider_without_forced_skew_join(
    spark, configure, capsys
):
    configure(
        MINI_CLUSTER_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    )
    claims_df = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id AS claim_id",
        "id AS patient_id",
        "if(id % 3 = 0, 0, id) AS provider_id",
        "id % 50 AS payer_id",
        "string(id % 5) AS drug_name",
        "date_from_unix_date(int(id % 400)) AS fill_date",
        "30 AS days_supply",
    )
    payers_df = spark.range(50).selectExpr("id AS payer_id", "string(id) AS payer_type")
    geography_df = spark.range(NUM_ROWS + 1).selectExpr(
        "id AS provider_id", "id % 30 AS state"
    )
    report_df = monthly_report(
        claims_df, payers_df, geography_df, geography_df, Market("1", ["2"])
    )
    assert sum(row.total_claims for row in report_df.collect()) == NUM_ROWS
    report_df.explain()
    plan = capsys.readouterr().out
    plan = plan[: plan.rindex("== Initial Plan ==")]
    assert plan.count(f"Range (0, {NUM_ROWS},") == 2
    # One join on provider_id is an AQE skew join; the other reads claims pre-aggregated by provider.
    assert re.search(r"Join\(skew=true\) \[provider_id", plan)
    assert re.search(r"keys=\[month_start#\d+, drug_name#\d+, provider_id#\d+L\]", plan)


def get_weekly_report_shuffles(spark, plan_of, patient_id_expr):
    """Return the partition keys and input columns of each patient shuffle in the weekly report."""
    claims_df = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        f"{patient_id_expr} AS patient_id",
        "string(id % 5) AS drug_name",
        "date_from_unix_date(int(id % 400)) AS fill_date",
        "id % 90 AS days_supply",
        "id AS cost",
    )
    plan = re.sub(r"#\w+", "", plan_of(weekly_report(claims_df, Market("1", ["2"]))))
    exchange_pattern = (
        r"Input \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((patient_id.*), \d+\)"
    )
    return [
        (keys, set(columns.split(", ")))
        for columns, keys in re.findall(exchange_pattern, plan)
    ]


def test_weekly_report_shuffles_only_required_columns_once(spark, plan_of):
    required_columns = {"patient_id", "drug_name", "fill_date", "days_supply"}
    assert get_weekly_report_shuffles(spark, plan_of, "id % 9999") == [
        ("patient_id", required_columns)
    ]


def test_weekly_report_preaggregates_hot_patient_before_patient_shuffle(spark, plan_of):
    _, preagg_shuffle, patient_shuffle = get_weekly_report_shuffles(
        spark, plan_of, "if(id % 5 = 0, 0, id)"
    )
    assert preagg_shuffle[0] == "patient_id, year, week, drug_name"
    assert patient_shuffle[0] == "patient_id" and "claims" in patient_shuffle[1]


def test_prepartitioned_edges_are_not_reshuffled_for_join(spark, configure, plan_of):
    configure(MINI_CLUSTER_CONF)
    edges_df = graph._partition_by_node(
        spark.range(99).selectExpr("id % 9 AS node", "id AS dst")
    )
    plan = plan_of(
        edges_df.join(spark.range(9).selectExpr("id + 1 AS node"), "node", "left")
    )
    assert len(re.findall(r"\d\) Exchange", plan)) == 1
