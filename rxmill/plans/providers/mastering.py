"""Provider master data management: entity resolution and cross-source reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.functions.text import empty_to_null, normalize_text
from rxmill.operators.graph import connected_components
from rxmill.operators.similarity import find_single_edit_edges
from rxmill.sources.scratch import checkpoint


def build_golden_records(providers: DataFrame) -> DataFrame:
    """Assign each provider a ``golden_id``, the smallest ID in its cluster of matching records.

    Records match if they share a state and their names are within edit distance 1, ignoring case
    and surrounding spaces. Matching is transitive. Records missing a name or state never match.
    """
    records = providers.select(
        F.col("provider_id").alias("src"),
        empty_to_null(normalize_text("state")).alias("block"),
        empty_to_null(normalize_text("provider_name")).alias("text"),
    ).dropna()
    # Deduplicate before fuzzy matching, so even the most common name is compared only once.
    unique_names = checkpoint(
        records.groupBy("block", "text").agg(F.min("src").alias("node"))
    )
    exact_edges = records.join(unique_names, ["block", "text"]).select(
        "src", F.col("node").alias("dst")
    )
    clusters = connected_components(
        providers.select(F.col("provider_id").alias("node")),
        exact_edges.unionByName(find_single_edit_edges(unique_names)),
    )
    return clusters.toDF("provider_id", "golden_id", "group_size")


def find_master_data_issues(
    raw_claims: DataFrame, providers: DataFrame, geography: DataFrame
) -> DataFrame:
    """Reconcile claims with both master tables, returning one row per provider and issue."""

    def select_states(master: DataFrame, alias: str) -> DataFrame:
        return master.select(
            "provider_id", F.struct(normalize_text("state").alias("state")).alias(alias)
        )

    claim_counts = (
        raw_claims.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .count()
    )
    rules = {
        "NOT_IN_MASTER": F.col("master").isNull(),
        "NO_GEOGRAPHY": F.col("geography").isNull(),
        "NO_CLAIMS": F.col("count").isNull(),
        "STATE_CONFLICT": F.col("master.state") != F.col("geography.state"),
    }
    issues = F.array_compact(
        F.array([F.when(condition, issue) for issue, condition in rules.items()])
    )
    return (
        claim_counts.join(select_states(providers, "master"), "provider_id", "full")
        .join(select_states(geography, "geography"), "provider_id", "full")
        .select(
            "provider_id",
            F.explode(issues).alias("issue"),
            F.zeroifnull("count").alias("claims"),
        )
    )
