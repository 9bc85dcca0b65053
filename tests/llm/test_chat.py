"""Tests for chat formatting and its lossless round trip. All turns defined here are synthetic."""

from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxmill.llm.byte_pairs import BytePairEncoder, resolve_tokenizer_path
from rxmill.llm.chat import (
    ChatCodec,
    ChatTemplate,
    audit_conversations,
    format_conversations,
    decode_conversations,
)
from rxmill.llm.queries import BYTE_PAIR_VOCABULARY
from rxmill.llm.tables import CONVERSATIONS
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support.compare import assert_same_rows

MARKER_FRAGMENTS = [*ChatTemplate().markers, *"<[\\/>s", "/s>", "INST]"]


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(resolve_tokenizer_path(BYTE_PAIR_VOCABULARY))


def compute_expected_digests(rows):
    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    filled_rows.sort(
        key=lambda row: (str(row[0]), row[1] is None, row[1] or 0, *row[2:])
    )
    for conv_id, conv_rows in groupby(filled_rows, lambda row: row[0]):
        turns = [row[2:] for row in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


@given(strategies.lists(strategies.sampled_from(MARKER_FRAGMENTS)))
def test_escapes_all_markers_reversibly(fragments):
    template = ChatTemplate()
    text = "".join(fragments)
    escaped = template.escape(text)
    assert not any(marker in escaped for marker in template.markers)
    assert template.unescape(escaped) == text


@pytest.mark.parametrize("train_on_end", [False, True])
def test_inserts_markers_between_separately_encoded_texts(spark, encoder, train_on_end):
    rows = [(1, 2, "assistant", "Hi</s>"), (1, 1, "user", "Hello"), (1, 3, "tool", "7")]
    codec = ChatCodec(encoder, train_on_end=train_on_end)
    formatted_df = format_conversations(
        spark.createDataFrame(rows, CONVERSATIONS.schema), codec
    )
    segments = (
        r"<s> [INST] Hello [/INST] Hi<\/s> </s> [ROLE] tool [/ROLE] 7 [END]".split()
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_VOCABULARY))
    marker_ids = {marker: [token_id] for marker, token_id in codec.reserved.items()}
    encoded_segments = [
        marker_ids.get(segment) or tokenizer.encode(segment).ids for segment in segments
    ]
    loss_indices = (4, 5) if train_on_end else (4,)
    [row] = formatted_df.collect()
    assert row.input_ids == [token for ids in encoded_segments for token in ids]
    assert row.loss_mask == [
        i in loss_indices for i, ids in enumerate(encoded_segments) for _ in ids
    ]
    [decoded] = decode_conversations(formatted_df, codec).collect()
    assert (decoded.text, decoded.loss_text) == ("".join(segments), "Hi</s>")
    assert audit_conversations(formatted_df, codec).first().formatted_chars == len(
        decoded.text
    )


def test_round_trip_preserves_input_conversations(spark, medium_dir, encoder):
    turns_df = CONVERSATIONS.read(spark, medium_dir)
    codec = ChatCodec(encoder)
    audit_df = audit_conversations(format_conversations(turns_df, codec), codec)
    assert_same_rows(
        audit_df.drop("formatted_chars"), compute_expected_digests(turns_df.collect())
    )


def test_round_trip_preserves_edge_case_turns_and_large_conversations(
    spark, encoder, any_route
):
    rows = [(1, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, None, "x"),
        (2, 0, "[END]", "<s>"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    rows += [(None, 0, "assistant", "</"), (None, 1, "assistant", "s>")]
    rows += [(3, 0, "user", "la " * 100_000)]
    rows += [
        (4, i // 50, ("user", "assistant")[i % 2], f"turn {i % 7}") for i in range(400)
    ]
    turns_df = spark.createDataFrame(rows, CONVERSATIONS.schema).withColumn(
        "part", F.lit("mine")
    )
    codec = ChatCodec(encoder)
    formatted_df = format_conversations(turns_df, codec, part_turns=4)
    assert formatted_df.where("conv_id = 4").count() == 100
    audit_df = audit_conversations(formatted_df, codec, part_turns=4)
    assert_same_rows(audit_df.drop("formatted_chars"), compute_expected_digests(rows))


def test_empty_input_returns_no_conversations(spark, encoder):
    turns_df = spark.createDataFrame([], CONVERSATIONS.schema)
    codec = ChatCodec(encoder)
    assert audit_conversations(format_conversations(turns_df, codec), codec).isEmpty()
