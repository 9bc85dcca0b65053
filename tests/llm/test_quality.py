"""Tests for text statistics against SQL, and for the quality filter against held-out labels."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rxmill.llm import queries, sql
from rxmill.llm.quality import assess_quality, fit_log_ratios
from rxmill.llm.tables import DOCUMENTS, LABELS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_shuffle,
    make_documents_df,
    generate_random_words,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.tables import make_records, write_table


def test_report_matches_sql(spark, medium_dir):
    report_df = queries.document_quality(spark, medium_dir)
    assert_no_python_or_shuffle(report_df)
    assert_matches_sql(
        report_df.drop("kept", "log_ratio"), sql.TEXT_STATISTICS, medium_dir
    )
    assert report_df.where("base_failed AND kept").isEmpty()


def test_edge_case_text_statistics_match_sql(spark, tmp_path):
    # Synthetic texts, deliberately garbled.
    rng, fragments = random.Random(1), [
        "a",
        "A",
        "b#",
        "é😀",
        *" " * 4,
        *"\n\n\t\r\x0b\x85|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    write_table(
        tmp_path,
        DOCUMENTS,
        make_records("doc_id text", *enumerate(texts + EDGE_CASE_TEXTS)),
    )
    write_table(tmp_path, LABELS, [])
    report_df = queries.document_quality(spark, str(tmp_path))
    assert_matches_sql(
        report_df.drop("kept", "log_ratio"), sql.TEXT_STATISTICS, str(tmp_path)
    )
    assert report_df.where("log_ratio != 0 OR kept = base_failed").isEmpty()


def test_window_hash_collisions_are_not_counted_as_repeats(spark):
    words = [*map(str, range(400_000)), "7", "8", "9"]
    scored_df = assess_quality(make_documents_df(spark, [(1, " ".join(words))]), [0.0])
    assert collect_rows(scored_df.select("n_words", "n_repeat_words")) == [(400_003, 6)]


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def get_ngrams(text):
        tokens = text.replace("!!", " !!").split()
        return [*tokens, *zip(tokens, [*tokens[1:], None], strict=True)]

    texts = ["the cat sat", "the dog sat", "buy!! buy!! the"]
    corpus_counts = Counter(ngram for text in texts for ngram in get_ngrams(text))
    target_counts = Counter(ngram for text in texts[:2] for ngram in get_ngrams(text))
    scale = target_counts.total() / corpus_counts.total()
    log_ratios = {
        ngram: math.log((target_counts[ngram] + 1) / (scale * n + 1))
        for ngram, n in corpus_counts.items()
    }

    documents_df = make_documents_df(spark, enumerate(texts))
    trusted_df = make_documents_df(
        spark, [(0, None), (1, None), (1, None), (None, None), (9, None)]
    )
    fitted_ratios = fit_log_ratios(documents_df, trusted_df, pseudo_count=1)
    scores = [
        row.log_ratio
        for row in sorted(assess_quality(documents_df, fitted_ratios).collect())
    ]
    expected = [
        sum(map(log_ratios.get, get_ngrams(text))) / len(get_ngrams(text))
        for text in texts
    ]
    assert scores == pytest.approx(expected, abs=1e-4)


def test_predictions_match_held_out_labels(spark, medium_dir):
    documents_df = DOCUMENTS.read(spark, medium_dir)
    trusted_df = queries.trusted_ids(spark, medium_dir)
    scored_df = assess_quality(
        documents_df, fit_log_ratios(documents_df, trusted_df.where("doc_id % 2 = 0"))
    )
    held_out_df = scored_df.join(LABELS.read(spark, medium_dir), "doc_id").where(
        "doc_id % 2 = 1"
    )
    outcomes = Counter(
        collect_rows(held_out_df.where("NOT base_failed").select("quality", "kept"))
    )
    assert set(outcomes) == {(1, True), (0, False)}


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    text = " ".join(generate_random_words(50, 1))
    documents_df = make_documents_df(
        spark, [(None, text), (1, text), (1, text), (2, None)]
    )
    documents_df = documents_df.withColumns(
        dict.fromkeys(["KEPT", "n_words", "trusted", "a.b"], F.lit("mine"))
    )
    scored_df = assess_quality(documents_df, fit_log_ratios(documents_df, documents_df))
    expected = [("mine", "mine", 50, True)] * 3 + [("mine", "mine", 0, False)]
    assert_same_rows(scored_df.select("trusted", "`a.b`", "n_words", "kept"), expected)
    assert assess_quality(
        documents_df.limit(0), fit_log_ratios(documents_df.limit(0), documents_df)
    ).isEmpty()
