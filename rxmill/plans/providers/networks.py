"""Provider graphs built from shared patients.

A patient with n providers contributes n - 1 edges rather than all pairs, so the edge count stays
linear even for a placeholder patient shared by every provider.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.operators.firsts import ascending_nulls_last
from rxmill.operators.graph import connected_components, pagerank
from rxmill.operators.joins import join_null_safe
from rxmill.operators.ordered import with_next_row
from rxmill.sources.scratch import checkpoint


def _provider_nodes(contacts: DataFrame) -> DataFrame:
    return contacts.select(F.col("provider_id").alias("node")).distinct()


def find_care_networks(claims: DataFrame) -> DataFrame:
    """Assign each provider to its connected component in the shared-patient graph."""
    contacts = checkpoint(claims.select("patient_id", "provider_id").distinct())
    hub_nodes = contacts.groupBy("patient_id").agg(F.min("provider_id").alias("dst"))
    edges = join_null_safe(
        contacts.toDF("patient_id", "src"), hub_nodes, ["patient_id"]
    )
    networks = connected_components(_provider_nodes(contacts), edges)
    return networks.toDF("provider_id", "network_id", "network_size")


def get_first_contacts(claims: DataFrame) -> DataFrame:
    """Return the ``first_fill`` date for each patient-provider pair."""
    dated_claims = claims.where(F.col("fill_date").isNotNull())
    return dated_claims.groupBy("patient_id", "provider_id").agg(
        F.min("fill_date").alias("first_fill")
    )


def build_patient_flow_edges(contacts: DataFrame) -> DataFrame:
    """Build directed edges between a patient's consecutive providers, weighted by patient count."""
    sort_order = ascending_nulls_last("first_fill", "provider_id")
    return (
        with_next_row(contacts, ["patient_id"], sort_order, ["provider_id"])
        .where(F.col("next").isNotNull())
        .groupBy(
            F.col("provider_id").alias("src"), F.col("next.provider_id").alias("dst")
        )
        .agg(F.count("*").alias("weight"))
    )


def compute_provider_influence(
    claims: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each provider's ``inbound_patients`` and patient-flow PageRank (``influence``)."""
    contacts = checkpoint(get_first_contacts(claims))
    edges = checkpoint(build_patient_flow_edges(contacts))
    inbound = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("patients")
    )
    return (
        pagerank(_provider_nodes(contacts), edges, iterations, damping)
        .join(inbound, "node", "left")
        .select(
            F.col("node").alias("provider_id"),
            F.zeroifnull("patients").alias("inbound_patients"),
            F.col("score").alias("influence"),
        )
    )
