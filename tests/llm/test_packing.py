"""Tests for sequence packing against the tokenizer library and a quadratic optimal-split search."""

import zlib
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxmill.llm import queries, word_cache
from rxmill.llm.byte_pairs import BytePairEncoder, resolve_tokenizer_path
from rxmill.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'.,a Z1é\u00a0\u3000\x1c😀",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(resolve_tokenizer_path(queries.BYTE_PAIR_VOCABULARY))


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.BYTE_PAIR_VOCABULARY)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def collect_sorted_pieces(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = []
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, sizes = zip(
            *((piece.offset, piece.length) for piece in sequence), strict=True
        )
        assert list(offsets) == [0, *accumulate(sizes)][:-1]
        lengths.append(sum(sizes))
    return lengths


@settings(max_examples=300, deadline=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


def test_encodes_correctly_after_full_cache_resets(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "_MAX_BYTES", 0)
    for text in ("one two one", "two three"):
        assert encoder.encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_sliced_encoding_preserves_text_order(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "_SLICE_BYTES", 150)
    texts = [*EDGE_CASE_TEXTS, "longer than a slice " * 40, *EDGE_CASE_TEXTS]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


@given(
    strategies.lists(
        strategies.tuples(strategies.integers(1, 9), strategies.integers(0, 30))
    )
)
def test_splits_are_optimal(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(
        zip(positions, [0, *(penalty for _, penalty in steps)], strict=True)
    )
    min_cost = {0: 0}
    for end in positions[1:]:
        costs = [
            cost + 20 - (end - start)
            for start, cost in min_cost.items()
            if end - start <= 20
        ]
        min_cost[end] = min(costs) + penalties[end]
    windows = list(
        pairwise(find_optimal_splits(positions, list(penalties.values()), 20))
    )
    assert all(end - start <= 20 for start, end in windows)
    assert (
        sum(20 - (end - start) + penalties[end] for start, end in windows)
        == min_cost[positions[-1]]
    )


def test_plan_covers_every_token_once_with_low_padding(spark, medium_dir, library_ids):
    tokens_by_doc = {
        row["doc_id"]: [*library_ids(row["text"]), 1]
        for row in support.read_input_records(medium_dir)
    }
    pieces = collect_sorted_pieces(queries.packing_plan(spark, medium_dir))
    offsets = dict.fromkeys(tokens_by_doc, 0)
    for piece in pieces:
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            offsets[piece.doc_id],
            len(token_ids),
        )
        offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : offsets[piece.doc_id]]
        )
    assert offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.985 * 2048


def test_preserves_order_of_edge_case_rows_across_shards(spark, encoder, library_ids):
    rows = [
        (None, "no id"),
        (-5, "a"),
        (-5, "a"),
        (-5, "b"),
        *enumerate(EDGE_CASE_TEXTS * 20),
    ]
    rows += [(2**40, "endless " * 30_000), (2**62, "Short one. " * 500)]
    docs_df = make_documents_df(spark, reversed(rows)).withColumns(
        {"shard": F.lit(0), "start": F.lit(0)}
    )
    pieces, repartitioned_pieces = (
        collect_sorted_pieces(
            pack_documents(df, encoder, PackingConfig(capacity=64), run_bytes=2_000)
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert pieces == repartitioned_pieces
    expected_tokens = [token for _, text in rows for token in (*library_ids(text), 1)]
    assert [token for piece in pieces for token in piece.ids] == expected_tokens
    assert max(get_sequence_lengths(pieces)) <= 64
    assert {piece.ids[-1] for piece in pieces if piece.doc_id == 2**62} == {
        *library_ids("."),
        1,
    }


@pytest.mark.parametrize(("text", "padded"), [("a b c", 4), ("a b c d", 16)])
def test_pads_sequences_unless_length_is_power_of_two(
    spark, encoder, library_ids, text, padded
):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, text)]), encoder, PackingConfig(capacity=16)
    )
    [sequence] = assemble_sequences(pieces_df, capacity=16).collect()
    assert sequence.input_ids == [*library_ids(text), 1, *[0] * 16][:padded]


def test_empty_input_returns_no_pieces(spark, encoder):
    assert pack_documents(make_documents_df(spark, []), encoder).isEmpty()
