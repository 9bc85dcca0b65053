"""Weekly volumes and switch alerts, updated incrementally from a stream of pharmacy claims."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.functions.dates import is_between_dates, week_start
from rxmill.operators.firsts import ascending_nulls_last, first_per_key
from rxmill.operators.joins import materialize_with_size
from rxmill.plans.oncology import layers
from rxmill.plans.oncology.switching import COMPETITOR_DRUGS, TARGET_DRUG, Market
from rxmill.sources.scratch import checkpoint
from rxmill.sources.tables import DRUG_MDM, RAW_CLAIMS_RX, Table
from rxmill.streaming.runner import (
    open_bucketed_table,
    read_stream,
    run_stream,
    open_stream_table,
)

WEEKLY_VOLUME = Table(
    "counts",
    {
        "week_start": "date",
        "drug_name": "string",
        "claims": "bigint",
        "unique_patients": "bigint",
    },
    key=("week_start", "drug_name"),
)

# Distinct claim IDs and patient IDs seen per week and drug.
WEEKLY_MEMBERS = Table(
    "members",
    {
        "week_start": "date",
        "drug_name": "string",
        "is_claim": "boolean",
        "id": "bigint",
    },
    key=("id", "is_claim", "week_start", "drug_name"),
)

SWITCH_ALERTS = Table(
    "switch_alerts",
    {
        "patient_id": "bigint",
        "competitor": "string",
        "competitor_date": "date",
        "switch_date": "date",
    },
    key=("patient_id",),
)


def _distinct_weekly_ids(fills: DataFrame) -> DataFrame:
    stacked_ids = F.stack(F.lit(2), F.lit(True), "claim_id", F.lit(False), "patient_id")
    week = week_start("fill_date").alias("week_start")
    return fills.select(
        week, "drug_name", stacked_ids.alias("is_claim", "id")
    ).distinct()


def _count_weekly_ids(ids_df: DataFrame) -> DataFrame:
    is_claim = F.col("is_claim")
    return ids_df.groupBy(*WEEKLY_VOLUME.key).agg(
        F.count_if(is_claim).alias("claims"),
        F.count_if(~is_claim).alias("unique_patients"),
    )


class WeeklyVolume:
    """Distinct claim and patient counts per week and drug.

    Previously seen IDs are appended to a table rather than held in the state store. This lets each
    batch be deduplicated before its shuffle, so heavily duplicated IDs do not cause task skew.
    """

    def __init__(self, spark: SparkSession, path: str):
        quarter = F.trunc("week_start", "quarter")
        self.members = open_stream_table(spark, path, WEEKLY_MEMBERS, quarter)
        self.counts = open_stream_table(spark, path, WEEKLY_VOLUME)

    def add(self, fills: DataFrame, _batch_id: int) -> None:
        """Append a batch's new IDs and recompute the affected weeks' counts. This is idempotent."""
        batch_ids = materialize_with_size(_distinct_weekly_ids(fills))
        week = F.col("week_start")
        week_aggs = F.min(week), F.max(week), F.collect_set(F.unix_date(week))
        min_week, max_week, epoch_days = batch_ids.rows.agg(*week_aggs).first()
        week_filter = is_between_dates(week, min_week, max_week) & F.unix_date(
            week
        ).isin(epoch_days)
        join_keys = list(WEEKLY_MEMBERS.key)
        # Small batches are broadcast to find existing IDs without shuffling the stored table.
        existing_df = (
            self.members.read()
            .where(week_filter)
            .join(batch_ids.for_join(), join_keys, "left_semi")
        )
        self.members.append(batch_ids.rows.join(existing_df, join_keys, "left_anti"))
        self.counts.upsert(
            checkpoint(_count_weekly_ids(self.members.read().where(week_filter)))
        )


def switch_alerts(fills: DataFrame, market: Market) -> DataFrame:
    """Return each patient's first competitor fill and their first target fill strictly after it.

    A late-arriving competitor fill can make any previously seen target fill the switch, so all of
    a patient's target dates are kept in state, bounded by the number of calendar days. The
    competitor date can only move earlier, so an alert may be updated but is never retracted.
    """
    fill = F.struct(
        F.col("fill_date").alias("competitor_date"),
        F.col("drug_name").alias("competitor"),
    )
    candidate_dates = F.filter(
        "target_dates", lambda day: day > F.col("first.competitor_date")
    )
    return (
        fills.where(market.is_target | market.is_competitor)
        .groupBy("patient_id")
        .agg(
            F.min(F.when(market.is_competitor, fill)).alias("first"),
            F.collect_set(F.when(market.is_target, F.col("fill_date"))).alias(
                "target_dates"
            ),
        )
        .select(
            "patient_id", "first.*", F.array_min(candidate_dates).alias("switch_date")
        )
        .where(F.col("switch_date").isNotNull())
    )


def current_alerts(alerts: DataFrame) -> DataFrame:
    """Return each patient's latest alert version, which is the one with the earliest dates."""
    sort_order = ascending_nulls_last("competitor_date", "competitor", "switch_date")
    return first_per_key(alerts, ["patient_id"], sort_order)


def _read_fills_stream(spark: SparkSession, inbox_dir: str, data_dir: str) -> DataFrame:
    cleaned_df = layers.clean_claims(read_stream(spark, RAW_CLAIMS_RX, inbox_dir))
    return layers.build_fills(cleaned_df, DRUG_MDM.read(spark, data_dir))


def stream_weekly_volume(
    spark: SparkSession,
    inbox_dir: str,
    data_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update weekly claim and patient counts per drug, deduplicating redelivered claims."""
    volume = WeeklyVolume(spark, output_dir)
    run_stream(
        _read_fills_stream(spark, inbox_dir, data_dir), output_dir, volume.add, every
    )
    return volume.counts.read()


def follow_switch_alerts(
    spark: SparkSession,
    inbox_dir: str,
    data_dir: str,
    output_dir: str,
    target: str = TARGET_DRUG,
    competitors: Sequence[str] = COMPETITOR_DRUGS,
    every: str | None = None,
) -> DataFrame:
    """Maintain an alert for each patient who switches from a competitor to the target drug."""
    table = open_bucketed_table(spark, output_dir, SWITCH_ALERTS)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        changed_df, _ = table.changes(batch_df, current_alerts)
        if not changed_df.isEmpty():
            table.append(changed_df, current_alerts)

    alerts = switch_alerts(
        _read_fills_stream(spark, inbox_dir, data_dir), Market(target, competitors)
    )
    run_stream(alerts, output_dir, process_batch, every)
    return current_alerts(table.read())
