"""Graph algorithms on DataFrames: nodes have a ``bigint`` ``node``, edges ``src`` and ``dst``.

Neighbours are only aggregated or joined, never collected into a list, so a high-degree node can
account for any fraction of the edges. Every iteration is saved to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.operators.joins import (
    SizedDataFrame,
    get_broadcast_threshold,
    materialize_with_size,
    with_group_aggregates,
)
from rxmill.operators.skew import spread_by
from rxmill.session import setting
from rxmill.sources.scratch import checkpoint, checkpoint_and_aggregate, release, stage

_SCORE_BYTES = 16

# Number of extra leader pointers to follow before contracting the graph. Each hop joins only
# nodes, and saves passes over the much larger edge table.
_EXTRA_HOPS = 3


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.where(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` the neighbour with the smallest hash as its ``leader``."""
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "src", "dst", "dst", "src").alias("node", "leader")
    )
    min_neighbour = F.min_by("leader", F.xxhash64(F.lit(seed), "leader"))
    return symmetric_edges.groupBy("node").agg(min_neighbour.alias("leader"))


def _replace_with_leader(rows: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the node in ``column`` with its leader, if it has one."""
    lookup = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    joined = rows.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _choose_leaders(edges: DataFrame, seed: int) -> SizedDataFrame:
    """Assign each node a ``leader`` in its component, shared by many nearby nodes.

    Following minimum-hash neighbours quickly reaches a two-node cycle. The smaller of the two
    becomes the leader of every node whose walk reaches that cycle.
    """
    min_neighbours = materialize_with_size(_min_hash_neighbours(edges, seed))
    walks = min_neighbours.rows
    for _ in range(_EXTRA_HOPS):
        walks = _replace_with_leader(
            walks.withColumn("previous", F.col("leader")),
            "leader",
            min_neighbours.for_join(),
        )
    leaders = materialize_with_size(
        walks.select("node", F.least("leader", "previous").alias("leader"))
    )
    release(min_neighbours.rows)
    return leaders


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node id) and component ``size``.

    As in Boruvka's algorithm, nodes with the same leader are merged until no edges remain. Each
    iteration shrinks the graph by a constant factor, so even a long chain takes O(log n) steps.
    """
    leader_mappings = [nodes.select("node", F.col("node").alias("leader"))]
    edges = stage(_simplify_edges(edges))
    while not edges.isEmpty():
        leaders = _choose_leaders(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders.rows)
        contracted = _replace_with_leader(
            _replace_with_leader(edges, "src", leaders.for_join()),
            "dst",
            leaders.for_join(),
        )
        previous_edges = edges
        edges = stage(_simplify_edges(contracted))
        release(previous_edges)
    release(edges)

    # Compose the mappings from last (smallest) to first so each large table is joined only once.
    labels = leader_mappings[-1]
    for mapping in reversed(leader_mappings[:-1]):
        labels = _replace_with_leader(mapping, "leader", labels)
    labels = checkpoint(labels)
    release(*leader_mappings)
    aggregates = F.min("node").alias("component"), F.count("*").alias("size")
    return with_group_aggregates(labels, ["leader"], *aggregates).drop("leader")


def _partition_by_node(links: DataFrame) -> DataFrame:
    """Checkpoint staged links partitioned and sorted by ``node`` so joins do not reshuffle them."""
    # A checkpoint preserves its partitioning only if adaptive execution cannot change it.
    with setting(links.sparkSession, "spark.sql.adaptive.enabled", "false"):
        partitioned = checkpoint(spread_by(links, "node").sortWithinPartitions("node"))
    release(links)
    return partitioned


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each node's PageRank ``score`` after a fixed number of ``iterations``.

    Edges must have a positive ``weight``. Scores start uniform and always sum to 1. Dangling nodes
    distribute their score across all nodes. The uniform part of the score is tracked as a scalar,
    ``base``, so each iteration is one join and one aggregation over the edges alone, and the edges
    are never reshuffled.
    """
    nodes, node_count = checkpoint_and_aggregate(nodes, F.count("*"))
    if node_count == 0:
        return nodes.withColumn("score", F.lit(0.0))

    outgoing = with_group_aggregates(edges, ["src"], F.sum("weight").alias("total"))
    share = damping * F.col("weight") / F.col("total")
    links = stage(
        outgoing.select(F.col("src").alias("node"), "dst", share.alias("share"))
    )
    can_broadcast = node_count * _SCORE_BYTES <= get_broadcast_threshold(
        nodes.sparkSession
    )
    if not can_broadcast:
        links = _partition_by_node(links)

    scores = nodes.withColumn("score", F.lit(0.0)).limit(0)
    base = 1 / node_count
    for _ in range(iterations):
        incoming_score = F.sum(F.zeroifnull("score") * F.col("share")) + base * F.sum(
            "share"
        )
        scored = links.join(
            F.broadcast(scores) if can_broadcast else scores, "node", "left"
        )
        previous_scores, (scores, propagated_mass) = scores, checkpoint_and_aggregate(
            scored.groupBy(F.col("dst").alias("node")).agg(
                incoming_score.alias("score")
            ),
            F.zeroifnull(F.sum("score")),
        )
        release(previous_scores)
        base = (1 - propagated_mass) / node_count
    release(links)
    return nodes.join(scores, "node", "left").withColumn(
        "score", F.zeroifnull("score") + base
    )
