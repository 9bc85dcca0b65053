"""Near-duplicate detection using an LSH forest (Bawa, Condie and Ganesan, 2005).

1. Deduplicate documents by shingle set, so exact duplicates add no further cost.
2. Each tree sorts the remaining documents by a MinHash signature. Documents with the same prefix
   form a region (LSH bucket); near duplicates share one in some tree with high probability.
3. A document shares its longest prefix with a neighbour in sort order, so the candidate depth
   adapts to the region: deep in dense regions, shallow in sparse ones. Checking two such
   neighbours per document connects a group of any size in linear time.
4. Search exhaustively only in regions that still contain several components. Large groups that
   share only boilerplate are pruned by shingle counts, and the rest are compared exactly in tiles
   of bounded size. No edge within a region is missed, and no full pair list is materialized.

Every edge is verified against the full shingle sets, and every step is materialized to shared
storage. This includes aggregates that are joined back, as Spark cannot otherwise split skewed keys.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.llm.arrays import differs_from_previous, to_list_array, rebatch_by_size
from rxmill.llm.collisions import collision_candidate_mask, range_partition_and_sort
from rxmill.llm.minhash import TAIL_LEVELS, SimilarityConfig, find_component_roots
from rxmill.operators.firsts import first_per_key
from rxmill.operators.graph import connected_components
from rxmill.operators.skew import spread_by
from rxmill.sources.scratch import checkpoint, release, stage

_BATCH_BYTES = 1 << 19
_BLOCK_SHINGLES = 1 << 19
_MEMBER_COLUMNS = ["core", "node", "doc_id", "n_shingles"]


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            sets = config.shingle_sets(batch["text"])
            regions, tails = config.paths(sets)
            offsets = np.arange(len(sets) + 1) * config.trees
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "region": to_list_array(regions.ravel(), offsets),
                    "tail": to_list_array(tails.ravel(), offsets),
                }
            )

    path_schema = "region array<long>, tail array<int>"
    return texts.mapInArrow(
        sketch_batches,
        f"doc_id long, n_shingles long, fingerprint binary, {path_schema}",
    )


def _exact_duplicate_edges(
    sketches: DataFrame, unique_sketches: DataFrame
) -> DataFrame:
    targets = unique_sketches.select("fingerprint", F.col("doc_id").alias("dst"))
    edges = sketches.join(targets, "fingerprint").select(
        F.col("doc_id").alias("src"), "dst"
    )
    return edges.where(F.col("src") != F.col("dst"))


def _shared_region_members(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of shared regions with their ``neighbour`` and common prefix ``depth``."""

    def add_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, regions, tails = (
                batch[name].to_numpy() for name in ("doc_id", "region", "tail")
            )
            differing_bits = (tails ^ np.roll(tails, 1)).view(np.uint32)
            depth = sum(
                differing_bits >> 8 * level == 0 for level in range(TAIL_LEVELS)
            )
            neighbours = pa.array(np.roll(ids, 1), mask=differs_from_previous(regions))
            with_neighbours = batch.drop_columns("tail").append_column(
                "neighbour", neighbours
            )
            yield with_neighbours.append_column("depth", pa.array(depth)).filter(
                collision_candidate_mask(regions)
            )

    forest = unique_sketches.select(
        "doc_id", "n_shingles", F.inline(F.arrays_zip("region", "tail"))
    )
    return range_partition_and_sort(forest, "region", "tail", "doc_id").mapInArrow(
        add_neighbours,
        "doc_id long, n_shingles long, region long, neighbour long, depth long",
    )


def _build_neighbour_tiles(region_members: DataFrame) -> DataFrame:
    """Pair each document with its deepest neighbour and, to connect subgroups, its shallowest."""
    sort_key = F.struct(
        "depth", F.xxhash64("region", "doc_id").alias("lot"), "neighbour"
    )
    selected_neighbours = F.array(
        F.max(sort_key)["neighbour"], F.min(sort_key)["neighbour"]
    )
    pairs = (
        region_members.where(F.col("neighbour").isNotNull())
        .groupBy("doc_id")
        .agg(selected_neighbours.alias("chosen"))
        .select("doc_id", F.explode("chosen").alias("neighbour"))
        .select(F.sort_array(F.array("doc_id", "neighbour")).alias("pair"))
    )
    members = pairs.select(
        F.xxhash64("pair").alias("tile"), F.explode("pair").alias("doc_id")
    )
    return members.distinct().withColumn("node", F.col("doc_id"))


def _unresolved_region_members(
    region_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of multi-component regions, with their component id as ``node``.

    A region's largest component is its ``core``. Regions with the same core are merged so that a
    document is compared once rather than once per tree.
    """
    members = _with_component(region_members, "doc_id", components, "node")
    cores = (
        members.groupBy("region", "node")
        .agg((-F.count("*")).alias("rank"))
        .groupBy("region")
        .agg(
            F.min(F.struct("rank", "node"))["node"].alias("core"),
            F.count("*").alias("parts"),
        )
        .where(F.col("parts") > 1)
    )
    return members.join(checkpoint(cores), "region").select(*_MEMBER_COLUMNS).distinct()


def _count_blocks(members: DataFrame, block_documents: int) -> DataFrame:
    """Count the blocks needed for the members inside and outside each core."""
    weight = F.greatest("n_shingles", F.lit(_BLOCK_SHINGLES // block_documents))

    def count_blocks_where(condition: Column) -> Column:
        return F.coalesce(
            F.ceil(F.sum(F.when(condition, weight)) / _BLOCK_SHINGLES), F.lit(1)
        )

    in_core = F.col("node") == F.col("core")
    counts = count_blocks_where(in_core).alias("inner"), count_blocks_where(
        ~in_core
    ).alias("outer")
    return checkpoint(members.groupBy("core").agg(*counts))


def _prune_candidates(
    members: DataFrame,
    large_groups: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Drop members of large groups that cannot match another component in their group.

    A match requires ``min_percent`` of a document's shingles to occur in another component.
    Counting these takes linear time, whereas comparing a group's blocks takes quadratic time.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            sets = config.shingle_sets(batch["text"])
            row_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
            hashes = pa.array(np.concatenate(sets).view(np.int64))
            yield batch.select(_MEMBER_COLUMNS).take(row_indices).append_column(
                "shingle", hashes
            )

    large_group_texts = texts.join(
        members.join(large_groups, "core", "left_semi"), "doc_id"
    )
    schema = ", ".join(f"{name} long" for name in (*_MEMBER_COLUMNS, "shingle"))
    shingles = stage(large_group_texts.mapInArrow(explode_shingles, schema))
    shingle_stats = shingles.groupBy("core", "shingle").agg(
        (F.min("node") < F.max("node")).alias("many")
    )
    candidates = (
        shingles.join(
            checkpoint(shingle_stats.where("many")), ["core", "shingle"], "left_semi"
        )
        .groupBy(*_MEMBER_COLUMNS)
        .count()
        .where(100 * F.col("count") >= config.min_percent * F.col("n_shingles"))
    )
    small_group_members = members.join(large_groups, "core", "left_anti")
    remaining_members = checkpoint(
        small_group_members.unionByName(candidates.drop("count"))
    )
    release(shingles)
    return remaining_members


def _block_tiles(members: DataFrame, counts: DataFrame) -> DataFrame:
    """Hash members into blocks and build a tile per block pair, skipping pairs within the core."""
    in_core = F.col("node") == F.col("core")
    doc_hash = F.xxhash64("doc_id")
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    block = F.when(in_core, num_outer + F.pmod(doc_hash, num_inner)).otherwise(
        F.pmod(doc_hash, num_outer)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_core, num_outer).otherwise(num_outer + num_inner) - 1
    )
    tile = F.xxhash64("core", F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        members.join(counts, "core")
        .withColumn("partner", F.explode(partner_blocks))
        .where(F.col("partner") != block)
        .select(tile.alias("tile"), "doc_id", "node")
    )


def _verify_candidate_pairs(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each tile's documents exactly and emit edges from each ``node`` to its component root."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES, together="tile"):
            sets, nodes = config.shingle_sets(batch["text"]), batch["node"].to_numpy()
            tile_starts = np.flatnonzero(
                differs_from_previous(batch["tile"].to_numpy())
            )
            root_indices = [
                start + find_component_roots(config.links(sets[start:end]))
                for start, end in pairwise([*tile_starts, len(sets)])
            ]
            roots = nodes[np.concatenate(root_indices)]
            yield pa.record_batch({"src": nodes, "dst": roots}).filter(nodes != roots)

    tile_texts = texts.join(tiles.hint("shuffle_hash"), "doc_id").select(
        "tile", "node", "text"
    )
    partitioned_texts = spread_by(tile_texts, "tile").sortWithinPartitions(
        "tile", "node"
    )
    return partitioned_texts.mapInArrow(compare_tiles, "src long, dst long")


def _compute_components(edges: DataFrame) -> DataFrame:
    edges = checkpoint(edges)
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return connected_components(nodes, edges)


def _with_component(
    rows: DataFrame, node_col: str, components: DataFrame, name: str
) -> DataFrame:
    """Add the component id of ``node_col`` as column ``name``. Isolated nodes use their own id."""
    lookup = components.select(
        F.col("node").alias(node_col), F.col("component").alias(name)
    )
    return rows.join(lookup, node_col, "left").withColumn(
        name, F.coalesce(name, node_col)
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_documents: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in a connected component of near duplicates, and the
    document with that id is kept. A null or blank ``text`` has no shingles and matches nothing.
    Rows with the same id are treated as one document, which can match through any of its texts.
    Rows with a null id have no component and are kept. Other columns are ignored.

    ``block_documents`` limits how many documents a task compares at once and does not affect results.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = stage(_compute_sketches(texts, config))
    valid_sketches = sketches.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    unique_sketches = stage(
        first_per_key(valid_sketches, ["fingerprint"], [F.col("doc_id")])
    )
    exact_edges = checkpoint(_exact_duplicate_edges(valid_sketches, unique_sketches))

    region_members = stage(_shared_region_members(unique_sketches))
    candidate_ids = region_members.select("doc_id").distinct().hint("shuffle_hash")
    candidate_texts = stage(texts.join(candidate_ids, "doc_id", "left_semi").distinct())

    neighbour_edges = _verify_candidate_pairs(
        _build_neighbour_tiles(region_members), candidate_texts, config
    )
    initial_components = checkpoint(
        _compute_components(neighbour_edges.union(exact_edges))
    )

    members = checkpoint(_unresolved_region_members(region_members, initial_components))
    counts = _count_blocks(members, block_documents)
    if not (large_groups := counts.where(F.col("outer") > 1)).isEmpty():
        members = _prune_candidates(members, large_groups, candidate_texts, config)
        counts = _count_blocks(members, block_documents)
    merged_components = _compute_components(
        _verify_candidate_pairs(_block_tiles(members, counts), candidate_texts, config)
    )
    release(unique_sketches, exact_edges, region_members, candidate_texts)

    assignments = _with_component(
        sketches.select("doc_id", "n_shingles"), "doc_id", initial_components, "part"
    )
    return _with_component(
        assignments, "part", merged_components, "component_id"
    ).select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group found by `find_near_duplicate_groups`, preserving all columns.

    If several rows share the kept id, keep the one with the longest text. Null-id rows are kept.
    """
    groups = find_near_duplicate_groups(documents, config)
    duplicate_ids = (
        groups.groupBy("doc_id")
        .agg(F.every("kept").alias("repeated"), F.count("*").alias("rows"))
        .where(~F.col("repeated") | (F.col("rows") > 1))
    )
    duplicate_ids = stage(duplicate_ids)
    passthrough_rows = documents.join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    )
    repeated_kept_ids = duplicate_ids.where("repeated")
    if repeated_kept_ids.isEmpty():
        return passthrough_rows.to(documents.schema)
    candidate_rows = documents.join(repeated_kept_ids, "doc_id", "left_semi").select(
        F.struct("*").alias("row")
    )
    window_spec = Window.partitionBy("row.doc_id").orderBy(
        F.length("row.text").desc(), F.to_json("row")
    )
    deduplicated_rows = candidate_rows.withColumn(
        "place", F.row_number().over(window_spec)
    ).where("place = 1")
    return passthrough_rows.unionByName(deduplicated_rows.select("row.*")).to(
        documents.schema
    )
