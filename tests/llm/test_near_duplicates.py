"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxmill.llm import near_duplicates, queries, sql
from rxmill.llm.minhash import SimilarityConfig
from rxmill.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_random_words,
    lower_ascii,
    split_words,
)
from tests.support.compare import assert_matches_sql, assert_same_rows


def get_shingles(text, size):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def groups_by_brute_force(texts, similarity):
    shingles = [get_shingles(text, similarity.shingle_words) for text in texts]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= similarity.min_percent * len(
            shingles[a] | shingles[b]
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (i, len(shingles[i]), group_id, i == group_id)
        for i, group_id in enumerate(group_ids)
    ]


def make_near_duplicate_corpus():
    """Build a shuffled corpus of near-duplicate texts.

    Includes a cluster near the similarity threshold, a long transitive chain, exact duplicates
    and edge cases.
    """
    rng = random.Random(1)
    base_words = generate_random_words(120, 1)
    cluster = [
        replace_words(base_words, rng.sample(range(120), rng.randint(2, 5)), n)
        for n in range(150)
    ]
    chain = generate_random_words(400, 2)
    texts = [
        " ".join(words)
        for words in (*cluster, *(chain[n : n + 100] for n in range(0, 300, 7)))
    ]
    texts += [
        "a b",
        "A  B\n",
        "b a",
        "a b a b a",
        "b a b a",
        *EDGE_CASE_TEXTS * 2,
        *["the same"] * 80,
    ]
    long_doc = generate_random_words(60_000, 3)
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[2_000:]),
        " ".join(long_doc[:30_000]),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "block_documents"),
    [(SimilarityConfig(3, 85), 16), (SimilarityConfig(), 1024)],
)
def test_groups_match_brute_force(spark, similarity, block_documents):
    texts = make_near_duplicate_corpus()
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), similarity, block_documents
    )
    assert_same_rows(groups_df, groups_by_brute_force(texts, similarity))


def test_skips_pairwise_comparison_for_documents_sharing_only_boilerplate(
    spark, monkeypatch
):
    boilerplate = generate_random_words(140, 0)
    texts = [
        " ".join(boilerplate + generate_random_words(60, seed))
        for seed in range(1, 300)
    ]
    texts.append(texts[7] + " more")
    block_tiles_spy = Mock(wraps=near_duplicates._block_tiles)
    monkeypatch.setattr(near_duplicates, "_block_tiles", block_tiles_spy)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), block_documents=4
    )
    assert_same_rows(groups_df, groups_by_brute_force(texts, SimilarityConfig()))
    candidates_df = block_tiles_spy.call_args.args[0]
    assert (
        candidates_df.where("node != core")
        .groupBy("core")
        .count()
        .where("count > 4")
        .isEmpty()
    )


def test_report_matches_sql(spark, medium_dir):
    report_df = queries.near_copy_groups(spark, medium_dir)
    assert_matches_sql(report_df, sql.NEAR_DUPLICATE_GROUPS, medium_dir)


def test_threshold_is_inclusive_and_empty_sets_never_match():
    shingles = [np.arange(size, dtype=np.uint64) for size in (100, 85, 84, 0, 0)]
    adjacency = SimilarityConfig(3, 85).links(shingles)
    assert (
        adjacency[0, 1:].tolist() == [True, False, False, False] and not adjacency[3, 4]
    )


def test_signature_agreement_approximates_jaccard_similarity():
    similarity = SimilarityConfig(shingle_words=1, min_percent=1, region_depth=1)
    words = generate_random_words(400, 4)
    shingles = similarity.shingle_sets(
        pa.array([" ".join(words[:300]), " ".join(words[100:])])
    )
    regions, _ = similarity.paths(shingles)
    assert (regions[0] == regions[1]).mean() == pytest.approx(0.5, abs=0.05)


def test_handles_null_ids_duplicate_ids_and_column_conflicts(spark):
    rows = [
        (None, "x y"),
        (None, "x y"),
        (2, "x y"),
        (2, "x y"),
        (3, "X Y"),
        (3, "z"),
        (4, "z"),
    ]
    docs_df = make_documents_df(spark, [*rows, (5, None)])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["kept", "row", "rows", "node"], F.lit("mine"))
    )
    ungrouped_rows = [(None, 1, None, True)] * 2 + [(5, 0, 5, True)]
    grouped_rows = [(2, 1, 2, True)] * 2 + [(3, 1, 2, False)] * 2 + [(4, 1, 2, False)]
    assert_same_rows(find_near_duplicate_groups(docs_df), ungrouped_rows + grouped_rows)
    deduped_rows = [(None, "x y"), (None, "x y"), (2, "x y"), (5, None)]
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*row, *["mine"] * 4) for row in deduped_rows]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
