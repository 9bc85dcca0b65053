"""Tests for top-k search against brute-force scoring of all pairs."""

from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxmill.llm import queries, sql
from rxmill.llm.search import Shard, quantize, top_k_search
from tests.support.compare import assert_matches_sql, assert_same_rows


def top_k_by_brute_force(rows, query_rows, k):
    results = []
    for query_id, query in query_rows:
        candidates = [row for row in rows if row[0] != query_id]
        scored = sorted(
            (-sum(map(mul, query, vector)), vec_id) for vec_id, vector in candidates
        )
        results += [
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(scored[:k])
        ]
    return results


@pytest.mark.parametrize("largest", [1, 20, 10**5, 3 * 10**8, 15 * 10**8])
@pytest.mark.parametrize("filled", [0.2, 1.0])
def test_pruned_search_matches_brute_force(largest, filled):
    rng = np.random.default_rng(1)
    scales = np.maximum(largest >> np.arange(12) // 2, 1)
    vectors = rng.integers(-scales, scales + 1, (3_000, 12))
    vectors *= rng.random((3_000, 12)) < filled
    ids = rng.permutation(3_000)
    rows = list(zip(ids.tolist(), vectors.tolist(), strict=True))
    query_indices, matches, scores = Shard(ids, vectors).search(
        ids[:25], vectors[:25], 7
    )
    expected = [
        (query_id, *match)
        for query_id, _, *match in top_k_by_brute_force(rows, rows[:25], 7)
    ]
    assert list(zip(ids[query_indices], matches, scores, strict=True)) == expected


def test_scores_saturate_on_int64_overflow():
    vectors = np.array([[2**40], [2**50], [1], [-(2**60)]])
    _, matches, scores = Shard(np.arange(4), vectors).search(
        np.array([9]), vectors[:1], 4
    )
    assert matches.tolist() == [0, 1, 2, 3]
    assert scores.tolist() == [2**63 - 1, 2**63 - 1, 2**40, 1 - 2**63]


def test_breaks_ties_across_shards_and_blocks(spark):
    vectors = np.random.default_rng(2).integers(-3, 4, (300, 4)).tolist()
    rows = [
        (i - 40, [3, 3, 3, 3] if i % 3 == 0 else vector)
        for i, vector in enumerate(vectors)
    ]
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<int>")
    queries_df = vectors_df.where("vec_id % 5 = 0")
    matches_df = top_k_search(
        vectors_df, queries_df, 6, shard_weights=80, block_weights=90
    )
    assert_same_rows(matches_df, top_k_by_brute_force(rows, rows[::5], 6))


def test_handles_edge_case_vectors_and_column_name_collisions(spark):
    valid_rows = [(0, [1.0, -0.01]), (1, [0.5]), (1, [0.5]), (2, [])]
    valid_rows += [(3, [0.0, 1.0, 1.0]), (4, [2.0**30])]
    invalid_embeddings = [None, [None, 1.0], [float("nan")], [float("-inf")], [1e30]]
    rows = [*valid_rows, (None, [1.0]), *enumerate(invalid_embeddings, start=10)]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>"
    ).withColumns(
        {
            "vector": quantize(F.col("embedding")),
            "score": F.lit("mine"),
            "shard": F.lit("mine"),
        }
    )
    quantized_rows = [
        (0, [64, -1]),
        (1, [32]),
        (1, [32]),
        (2, []),
        (3, [0, 64, 64]),
        (4, [2**36]),
    ]
    expected = top_k_by_brute_force(quantized_rows, dict(quantized_rows).items(), 20)
    assert_same_rows(top_k_search(vectors_df, vectors_df), expected)
    assert top_k_search(vectors_df.limit(0), vectors_df).isEmpty()
    assert top_k_search(vectors_df, vectors_df.limit(0)).isEmpty()


def test_report_matches_sql(spark, large_dir):
    assert_matches_sql(
        queries.best_matches(spark, large_dir), sql.TOP_K_MATCHES, large_dir
    )
