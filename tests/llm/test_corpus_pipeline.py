"""End-to-end tests for the corpus pipeline, with a synthetic test case for each stage."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rxmill.llm.byte_pairs import resolve_tokenizer_path
from rxmill.llm.queries import BYTE_PAIR_VOCABULARY
from rxmill.llm.tables import DOCUMENTS, LABELS
from rxmill.sources.scratch import stage
from tests.llm.support import EDGE_CASE_TEXTS, replace_words, generate_random_words
from tests.support.tables import make_df, make_records, write_table

VOCABULARY = generate_random_words(300, 1)


def generate_text(seed, num_words=200):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def corpus(data_dir, texts_by_id):
    write_table(data_dir, DOCUMENTS, make_records("doc_id text", *texts_by_id.items()))
    write_table(
        data_dir, LABELS, [{"doc_id": doc_id, "quality": 1} for doc_id in range(20)]
    )
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {doc_id: generate_text(doc_id) for doc_id in range(30)}
    dirty_docs = {
        30: generate_text(30).replace(" ", " $$$ "),
        31: None,
        32: clean_docs[1],
        33: " ".join(replace_words(clean_docs[2].split(), [50, 150], 1)),
        34: f"{generate_text(34)} {generate_text(3, 60)}",
        35: f"{generate_text(35)} someone@example.org",
    }
    tokens_by_doc = {}
    for piece in sorted(
        corpus_pipeline.run(spark, corpus(tmp_path, clean_docs | dirty_docs)).collect()
    ):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(piece.ids)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_VOCABULARY))
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == clean_docs | {
        34: generate_text(34),
        35: f"{generate_text(35)} [EMAIL]",
    }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(tmp_path, {})).isEmpty()


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality rules", 3),
        ("near duplicates", 7),
        ("repeated passages", 8),
        ("personal data", 8),
    ],
)
def test_stage_returns_document_schema_for_edge_case_input(
    spark, tmp_path, name, rows_left
):
    rows = [
        (None, generate_text(1)),
        (1, generate_text(1)),
        (1, generate_text(1)),
        *enumerate(EDGE_CASE_TEXTS, start=2),
    ]
    docs_df = make_df(spark, DOCUMENTS, make_records("doc_id text", *rows))
    conflicting_df = docs_df.withColumns(
        dict.fromkeys(["kept", "removed_words", "spans"], F.lit("mine"))
    )
    result_df = stage(
        dict(corpus_pipeline.STAGES)[name](spark, conflicting_df, corpus(tmp_path, {}))
    )
    assert (result_df.dtypes, result_df.count()) == (docs_df.dtypes, rows_left)
