"""Prescriber deciles and segmentation for sales force targeting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.functions.numbers import ratio
from rxmill.operators.joins import materialize_with_size
from rxmill.operators.learning import sparse_vector, with_cluster
from rxmill.operators.ordered import with_running_total
from rxmill.plans.sales.layers import is_target
from rxmill.sources.scratch import checkpoint


def _decile_by_volume(providers: DataFrame) -> DataFrame:
    """Map each distinct ``provider_trx`` to a decile, using integer hundredths for exactness."""
    scaled_trx_sum = F.sum((F.col("provider_trx") * 100).cast("long"))
    volume_totals = providers.groupBy("provider_trx").agg(scaled_trx_sum.alias("own"))
    return (
        with_running_total(
            volume_totals, [], [F.desc("provider_trx")], F.col("own"), "reached"
        )
        .withColumn("total", providers.agg(scaled_trx_sum).scalar())
        .selectExpr(
            "provider_trx", "int(10 - 10 * (reached - own) div total) AS decile"
        )
    )


def prescriber_deciles(sales_df: DataFrame, target_drugs: Sequence[str]) -> DataFrame:
    """Assign providers to deciles from 10 (highest volume) to 1, each about 10% of total volume.

    The decile depends on the cumulative volume of all higher-volume providers, so ties share one.
    """
    target_trx = F.zeroifnull(F.sum(F.when(is_target(target_drugs), F.col("trx"))))
    providers = checkpoint(
        sales_df.where(F.col("npi") != "")
        .groupBy("npi")
        .agg(F.sum("trx").alias("provider_trx"), target_trx.alias("target_trx"))
        .where(F.col("provider_trx") > 0)
    )
    return providers.join(_decile_by_volume(providers), "provider_trx").select(
        "npi",
        "provider_trx",
        "decile",
        ratio("target_trx", "provider_trx").alias("target_share"),
    )


def prescribing_mixes(sales_df: DataFrame) -> DataFrame:
    """Return each provider's ``provider_trx`` and ``mix``, a sparse vector of per-drug shares."""
    valid_df = sales_df.where(
        (F.col("trx") > 0) & F.col("drug_name").isNotNull() & (F.col("npi") != "")
    )
    volumes = checkpoint(
        valid_df.groupBy("npi", "drug_name").agg(F.sum("trx").alias("trx"))
    )
    drugs = volumes.select("drug_name").distinct()
    drug_index = materialize_with_size(
        with_running_total(drugs, [], [F.col("drug_name")], F.lit(1), "place")
    )
    # Divide integer hundredths so that equal mixes produce exactly equal shares.
    shares = F.transform(
        "entries.hundredths", lambda scaled_trx: scaled_trx / F.col("whole")
    )
    mix_vector = sparse_vector(drug_index.rows.count(), F.col("entries.index"), shares)
    return (
        volumes.join(drug_index.for_join(), "drug_name")
        .withColumns(
            {
                "index": F.col("place") - 1,
                "hundredths": (F.col("trx") * 100).cast("long"),
            }
        )
        .groupBy("npi")
        .agg(
            F.sum("trx").cast("decimal(20,2)").alias("provider_trx"),
            F.sum("hundredths").alias("whole"),
            F.sort_array(F.collect_list(F.struct("index", "hundredths"))).alias(
                "entries"
            ),
        )
        .select("npi", "provider_trx", mix_vector.alias("mix"))
    )


def prescriber_segments(sales_df: DataFrame, num_segments: int) -> DataFrame:
    """Assign each provider a zero-based ``segment`` by running k-means on prescribing mixes."""
    # K-means initialization depends on row order, so sort to make reruns reproducible.
    clustered_df = with_cluster(
        prescribing_mixes(sales_df).sortWithinPartitions("npi"), "mix", num_segments
    )
    return clustered_df.select("npi", "provider_trx", F.col("cluster").alias("segment"))
