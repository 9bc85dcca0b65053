"""Tests for SentencePiece encoding and decoding against the ``sentencepiece`` library."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from rxmill.llm import queries
from rxmill.llm.byte_pairs import resolve_tokenizer_path
from rxmill.llm.sentence_pieces import decode_ids, encode_texts, parse_model
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def serialized():
    return Path(resolve_tokenizer_path(queries.PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def model(serialized):
    return parse_model(serialized)


@pytest.fixture(scope="module")
def library(serialized):
    return SentencePieceProcessor(model_proto=serialized)


def generate_words_from_pieces(library, count):
    """Generate words from random pieces so that merges compete across piece boundaries."""
    rng = random.Random(1)
    return [library.decode(rng.choices(range(259, 32_000), k=4)) for _ in range(count)]


def test_competing_merges_match_library(model, library):
    runs = [
        unit * count
        for unit in (" ", "a", "=", "ab", "-=", " a")
        for count in range(1, 50)
    ]
    texts = [
        *generate_words_from_pieces(library, 20_000),
        *runs,
        *(f"x{run}the" for run in runs),
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoding_of_very_long_words_matches_library(model, library):
    rng = random.Random(3)
    texts = [
        unit * count
        for unit in ("a", " ", "the", "=-", "x")
        for count in (129, 225, 100_001)
    ]
    texts += [
        "".join(rng.choices(letters, k=60_000)) for letters in ("ACGT", "aaaaaaaaaaaab")
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(strategies.lists(strategies.text(), min_size=1))
def test_encode_and_decode_match_library_for_arbitrary_text(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [
        library.decode(token_ids) or "" for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_selects_best_segmentation(serialized, library, byte_fallback):
    proto = ModelProto.FromString(serialized)
    rng = random.Random(2)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.trainer_spec.byte_fallback = byte_fallback
    if not byte_fallback:
        del proto.pieces[3:259]
    for piece in proto.pieces:
        piece.score = rng.uniform(-14, -4)
    unigram = SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = [
        *generate_words_from_pieces(library, 2_000),
        "\U00013000\U00013001 x\n",
        "\U00013000",
    ]
    actual = parse_model(proto.SerializeToString()).encode(pa.array(texts)).to_pylist()
    # Ignore order: permutations of the same pieces, such as "a aa" and "aa a", have equal scores.
    assert list(map(sorted, actual)) == list(map(sorted, unigram.encode(texts)))


def test_report_token_ids_match_library(spark, medium_dir, library):
    ids_by_doc = {
        row["doc_id"]: library.encode(row["text"])
        for row in support.read_input_records(medium_dir)
    }
    expected = [
        (doc_id, token_ids, len(token_ids), True)
        for doc_id, token_ids in ids_by_doc.items()
    ]
    assert_same_rows(queries.document_pieces(spark, medium_dir), expected)


def test_edge_case_rows_round_trip(spark, model):
    long_text = "long text " * 600_000 + "a" * 999
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x"), (9, long_text)]
    encoded_df = encode_texts(
        make_documents_df(spark, rows).withColumn("ids", F.lit("mine")), model
    )
    decoded_df = decode_ids(encoded_df.drop("text"), model).select(
        "doc_id", "text", "round_trips"
    )
    assert_same_rows(decoded_df, [(doc_id, text or "", True) for doc_id, text in rows])
    assert encode_texts(make_documents_df(spark, []), model).isEmpty()


def test_space_symbol_is_reported_as_lossy(spark, model):
    documents_df = make_documents_df(spark, [(1, "a\N{LOWER ONE EIGHTH BLOCK}b")])
    assert not encode_texts(documents_df, model).first().round_trips


def test_invalid_ids_decode_to_placeholders(model):
    ids = pa.array(
        [None, [1, 2], [None], [-1], [40_000], [3 + 0xFF]], pa.list_(pa.int32())
    )
    assert model.decode(ids).to_pylist() == [
        "",
        "",
        *[" ⁇ "] * 3,
        "\N{REPLACEMENT CHARACTER}",
    ]
