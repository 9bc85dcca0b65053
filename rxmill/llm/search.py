"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995).

Vector components are treated as term weights. Rows are hash-partitioned into shards and queries
into blocks, both of bounded size. Each task indexes one shard by term, runs one block of queries
and emits only its top k per query. The per-shard results are then merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.llm.arrays import flatten_lists, concat_ranges

_INT64_INFO = np.iinfo(np.int64)
# Dtypes from fastest to slowest, with the limit up to which each represents integers exactly.
_EXACT_INTEGER_LIMITS = {
    np.float32: 2**24,
    np.float64: 2**53,
    np.int64: 2**63,
    object: math.inf,
}
_QUERIES_PER_PASS = 128
_FIRST_RANGE, _LONGEST_RANGE = 256, 4096

# Terms are non-essential while their upper bounds sum to less than this fraction of the threshold.
# Any value up to 1 is exact. Traversing is far cheaper than probing, so a smaller value is faster.
_NON_ESSENTIAL_SHARE = 0.25


def quantize(vector: Column, scale: int = 64) -> Column:
    """Map each component x to floor(scale * x), or null if null, non-finite or outside int64."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < float(_INT64_INFO.max), F.floor(scaled))

    return F.transform(vector, quantize_component)


class Shard:
    """An inverted index over rows sorted by id, with one posting list of weights per term."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self._ids = ids[order]
        self._postings = np.ascontiguousarray(vectors[order].T)
        self._lowest = self._postings.min(axis=1, initial=0)
        self._highest = self._postings.max(axis=1, initial=0)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, row id and score of each query's top ``k`` rows.

        Rows with the query's own id are excluded. Postings are scanned in row ranges. After each
        range the threshold (the k-th best score) rises, and more terms become non-essential. Later
        rows have larger ids and lose ties, so they must strictly exceed the threshold.
        """
        max_abs_score = (
            np.abs(queries) @ np.maximum(self._highest, -self._lowest).astype(float)
        ).max()
        dtype = next(
            t for t, limit in _EXACT_INTEGER_LIMITS.items() if 4 * max_abs_score < limit
        )
        queries = queries.astype(dtype)
        min_weights = self._lowest.astype(dtype)
        max_weights = self._highest.astype(dtype)
        bounds = np.maximum(queries * min_weights, queries * max_weights)
        term_order = np.argsort(bounds, axis=1)
        cum_bounds = np.zeros((len(queries), queries.shape[1] + 1), dtype)
        cum_bounds[:, 1:] = np.cumsum(
            np.take_along_axis(bounds, term_order, axis=1), axis=1
        )

        top_k = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype))
        thresholds = np.full(len(queries), -2 * int(max_abs_score) - 1, dtype)
        start = 0
        while start < len(self._ids):
            end = start + min(max(start, _FIRST_RANGE), _LONGEST_RANGE)
            postings = self._postings[:, start:end].astype(dtype)
            query_idx, row_idx, scores = _scores_above_threshold(
                postings, queries, term_order, cum_bounds, thresholds
            )
            if dtype is object:
                scores = scores.clip(_INT64_INFO.min + 1, _INT64_INFO.max)
            not_self = self._ids[start + row_idx] != query_ids[query_idx]
            candidates = (
                query_idx[not_self],
                start + row_idx[not_self],
                scores[not_self],
            )
            query_idx, row_idx, scores = map(
                np.concatenate, zip(top_k, candidates, strict=True)
            )
            order = np.lexsort((row_idx, -scores.astype(np.int64), query_idx))
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            kth_idx = order[rank == k - 1]
            top_idx = order[rank < k]
            thresholds[query_idx[kth_idx]] = scores[kth_idx]
            top_k = (query_idx[top_idx], row_idx[top_idx], scores[top_idx])
            start = end
        return top_k[0], self._ids[top_k[1]], top_k[2].astype(np.int64)


def _scores_above_threshold(
    postings: np.ndarray,
    queries: np.ndarray,
    term_order: np.ndarray,
    cum_bounds: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and score of every match above its query's threshold.

    ``term_order`` sorts each query's terms by upper bound, and ``cum_bounds[q, n]`` is the maximum
    score contribution of the first n terms.
    """
    remaining = (cum_bounds[:, 1:] < _NON_ESSENTIAL_SHARE * thresholds[:, None]).sum(
        axis=1
    )
    essential_weights = queries * (np.argsort(term_order, axis=1) >= remaining[:, None])
    # A single matrix product traverses the essential postings for all queries.
    essential_terms = np.flatnonzero((essential_weights != 0).any(axis=0))
    partial_scores = essential_weights[:, essential_terms] @ postings[essential_terms]
    partial_thresholds = thresholds - cum_bounds[np.arange(len(queries)), remaining]
    query_idx, row_idx = np.nonzero(partial_scores > partial_thresholds[:, None])
    scores = partial_scores[query_idx, row_idx]
    remaining = remaining[query_idx]

    active = np.flatnonzero(remaining)
    while len(active):
        remaining[active] -= 1
        q = query_idx[active]
        num_terms = remaining[active]
        term = term_order[q, num_terms]
        scores[active] += queries[q, term] * postings[term, row_idx[active]]
        active = active[
            (num_terms > 0)
            & (scores[active] + cum_bounds[q, num_terms] > thresholds[q])
        ]
    is_match = (remaining == 0) & (scores > thresholds[query_idx])
    return query_idx[is_match], row_idx[is_match], scores[is_match]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return vectors.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _to_ids_and_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = flatten_lists(table["vector"].combine_chunks())
    matrix = np.zeros((len(table), dim), np.int64)
    matrix.ravel()[
        concat_ranges(np.arange(len(table)) * dim, np.diff(offsets))
    ] = values
    return table["vec_id"].to_numpy(), matrix


def top_k_search(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 20,
    shard_weights: int = 1 << 22,
    block_weights: int = 1 << 21,
) -> DataFrame:
    """Return up to ``k`` corpus rows with the highest inner product for each query.

    Both inputs have a ``vec_id`` and a ``vector`` of integers; other columns are ignored. The
    result has ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Ties go to the smaller id.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and
    scores that overflow 64 bits are clamped. Duplicate rows are separate candidates, but a query
    never matches a row with its own id. Queries are deduplicated by id, keeping the
    lexicographically smallest vector.

    ``shard_weights`` and ``block_weights`` limit the number of vector components per task and do
    not affect the result.
    """
    corpus = _filter_valid_vectors(corpus)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    (corpus_count, corpus_dim), (query_count, query_dim) = (
        df.agg(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first()
        for df in (corpus, queries)
    )
    dim = max(corpus_dim, query_dim, 1)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(query_count * max(dim, k) / block_weights), 1)
    num_shards = max(
        math.ceil(corpus_count * dim / shard_weights),
        math.ceil(parallelism / num_blocks),
    )

    def search_shard(candidates: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(candidates) and len(block):
            shard, (ids, vectors) = Shard(
                *_to_ids_and_matrix(candidates, dim)
            ), _to_ids_and_matrix(block, dim)
            for start in range(0, len(ids), _QUERIES_PER_PASS):
                batch = slice(start, start + _QUERIES_PER_PASS)
                query_idx, match_ids, scores = shard.search(
                    ids[batch], vectors[batch], k
                )
                results.append(np.stack((ids[batch][query_idx], match_ids, scores)))
        return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        group_keys = {
            partition_col: F.pmod(F.hash("vec_id"), F.lit(num_partitions)),
            replica_col: F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))),
        }
        return df.withColumns(group_keys).groupBy("shard", "block")

    cogrouped = partition_and_replicate(
        corpus, "shard", num_shards, "block", num_blocks
    ).cogroup(
        partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        cogrouped.applyInArrow(search_shard, "query_id long, vec_id long, score long")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )
