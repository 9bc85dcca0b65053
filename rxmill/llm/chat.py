"""Encode conversations as token ids and loss masks for supervised fine-tuning, and decode them.

Each turn's text is tokenized separately and wrapped in the template's reserved ids, so no token
spans a turn boundary and no text can produce a marker token. Marker strings inside a text are also
escaped, so that the decoded form of a conversation is as unambiguous as its ids.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rxmill.llm.arrays import (
    WorkerCachedBroadcast,
    bounded_slices,
    interval_coverage,
    flatten_lists,
    to_list_array,
    rebatch_by_size,
    flatten_utf8,
)
from rxmill.llm.byte_pairs import BytePairEncoder
from rxmill.operators.ordered import with_ranks

_BATCH_BYTES = 4 << 20
_BATCH_IDS = 1 << 20
_DIGEST_BATCH_SIZE = 10_000
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class TurnMarkers(NamedTuple):
    """The markers before and after a turn's text."""

    opening: tuple[str, ...]
    closing: tuple[str, ...]


def _default_turn_markers() -> dict[str, TurnMarkers]:
    return {
        "system": TurnMarkers(("<<SYS>>",), ("<</SYS>>",)),
        "user": TurnMarkers(("[INST]",), ("[/INST]",)),
        "assistant": TurnMarkers((), ("</s>",)),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The markers (special tokens) that delimit a conversation's turns.

    Attributes:
        start: The marker that begins a conversation.
        frames: The markers for each known role. Each role's first closing marker must be unique.
        other: The markers before the name, after the name and after the text of any other role.
    """

    start: str = "<s>"
    frames: Mapping[str, TurnMarkers] = field(default_factory=_default_turn_markers)
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")

    @cached_property
    def markers(self) -> list[str]:
        """All distinct markers. They are assigned the ids after the vocabulary, in this order."""
        role_markers = (
            marker
            for frame in self.frames.values()
            for side in frame
            for marker in side
        )
        return list(dict.fromkeys((self.start, *role_markers, *self.other)))

    @cached_property
    def _in_text(self) -> re.Pattern[str]:
        patterns = (
            rf"{re.escape(marker[0])}\\*+{re.escape(marker[1:])}"
            for marker in self.markers
        )
        return re.compile("|".join(patterns))

    def escape(self, text: str) -> str:
        r"""Insert a backslash after each marker's first character: ``</s>`` becomes ``<\/s>``.

        An already escaped marker gets one more backslash, so that escaping is reversible.
        """
        return self._in_text.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def unescape(self, text: str) -> str:
        """Undo `escape`."""
        return self._in_text.sub(lambda match: match[0].replace("\\", "", 1), text)


class ChatCodec:
    """Encodes and decodes conversations using a chat template and a tokenizer.

    Args:
        trained_roles: The roles whose text is included in the loss.
        train_on_end: Whether to also include their closing markers, which teaches a model to stop.
    """

    def __init__(
        self,
        encoder: BytePairEncoder,
        template: ChatTemplate = ChatTemplate(),
        trained_roles: Sequence[str] = ("assistant",),
        train_on_end: bool = False,
    ) -> None:
        self._encoder, self._template = encoder, template
        self._trained_roles = trained_roles
        self._train_on_end = train_on_end
        tokens = encoder.token_bytes()
        self.reserved = {
            marker: len(tokens) + i for i, marker in enumerate(template.markers)
        }
        self._surfaces = pa.array(
            [*tokens, *map(str.encode, template.markers)], pa.large_binary()
        )

    def assemble(
        self, turns: pa.RecordBatch, part_starts: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Build the token ids and loss mask of each conversation part, given its start row."""
        escape = self._template.escape
        markers = self._template.markers
        roles = turns["role"].to_pylist()
        positions = turns["position"].to_pylist()
        custom_roles = list(set(roles) - set(self._template.frames))
        encoded = self._encoder.encode(
            pa.array(
                map(escape, (*custom_roles, *turns["text"].to_pylist())), pa.string()
            )
        )
        # Segments index into this lookup table: markers, then custom role names, then texts.
        marker_ids = pa.array(
            [[token_id] for token_id in self.reserved.values()], encoded.type
        )
        segment_table = pa.concat_arrays([marker_ids, encoded])
        role_segments = {
            role: [[markers.index(marker) for marker in side] for side in frame]
            for role, frame in self._template.frames.items()
        }
        before_name, after_name, end = map(markers.index, self._template.other)
        for segment, name in enumerate(custom_roles, start=len(markers)):
            role_segments[name] = [[before_name, segment, after_name], [end]]

        segments, turn_starts, loss_spans = [], [], []
        for row_idx, (role, position) in enumerate(zip(roles, positions, strict=True)):
            opening, closing = role_segments[role]
            turn_starts.append(len(segments))
            segments += [markers.index(self._template.start)] * (
                position == 1
            ) + opening
            if role in self._trained_roles:
                length = 1 + len(closing) if self._train_on_end else 1
                loss_spans.append((len(segments), len(segments) + length))
            segments += [len(markers) + len(custom_roles) + row_idx, *closing]

        ids, offsets = flatten_lists(segment_table.take(segments))
        mask = (
            interval_coverage(
                *offsets[np.array(loss_spans, np.int64).reshape(-1, 2).T], len(ids)
            )
            > 0
        )
        part_offsets = np.append(offsets[turn_starts][part_starts], len(ids))
        return to_list_array(ids, part_offsets), to_list_array(mask, part_offsets)

    def read(
        self, ids: np.ndarray, mask: np.ndarray
    ) -> tuple[list[tuple[str, str]], str, str]:
        """Decode ids into (role, text) turns, the text included in the loss, and the full text."""
        data, offsets = flatten_utf8(self._surfaces.take(ids))
        raw_bytes = data.tobytes()
        template = self._template
        first_reserved_id = self.reserved[template.start]
        role_by_end_marker = {
            frame.closing[0]: role for role, frame in template.frames.items()
        }
        turns, loss_texts, start = [], [], 0
        for end in np.flatnonzero(ids >= first_reserved_id):
            marker = template.markers[ids[end] - first_reserved_id]
            span = slice(offsets[start], offsets[end])
            if marker == template.other[1]:
                role_by_end_marker[template.other[2]] = template.unescape(
                    raw_bytes[span].decode()
                )
            elif marker in role_by_end_marker:
                turns.append(
                    (
                        role_by_end_marker[marker],
                        template.unescape(raw_bytes[span].decode()),
                    )
                )
            if mask[start:end].any():
                token_lengths = np.diff(offsets[start : end + 1])
                loss_bytes = data[span][np.repeat(mask[start:end], token_lengths)]
                loss_texts.append(
                    template.unescape(loss_bytes.tobytes().decode(errors="replace"))
                )
            start = end + 1
        return turns, "".join(loss_texts), raw_bytes.decode()


def format_conversations(
    turns: DataFrame, codec: ChatCodec, part_turns: int = 512
) -> DataFrame:
    """Encode each conversation as rows of ``conv_id``, ``part``, ``input_ids`` and ``loss_mask``.

    A part holds up to ``part_turns`` turns, so nearly every conversation fits in part 0, while a
    very long one is spread across tasks. Concatenating its parts in order gives the full sequence.

    Rows are ordered by ``turn`` with nulls last, then by ``role`` and ``text``; duplicate rows are
    kept as separate turns. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    normalized = turns.select(
        F.col("conv_id").cast("long"), "turn", "role", "text"
    ).fillna("")
    sort_cols = [F.asc_nulls_last("turn"), F.col("role"), F.col("text")]
    ranked = with_ranks(normalized, ["conv_id"], {}, {"position": sort_cols})
    part = F.floor((F.col("position") - 1) / part_turns).alias("part")
    # The groupBy reuses the partitioning from the ranking step, so texts are shuffled only once.
    grouped = ranked.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias(
            "turns"
        )
    )
    ordered = grouped.withColumn("run", F.monotonically_increasing_id()).select(
        "conv_id", "part", "run", F.inline("turns")
    )
    broadcast_codec = WorkerCachedBroadcast(turns.sparkSession, codec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES, together="run"):
            part_starts = np.flatnonzero(
                (batch["position"].to_numpy() - 1) % part_turns == 0
            )
            ids, mask = broadcast_codec.get().assemble(batch, part_starts)
            keys = batch.select(["conv_id", "part"]).take(part_starts)
            yield keys.append_column("input_ids", ids).append_column("loss_mask", mask)

    return ordered.mapInArrow(
        encode_batches,
        "conv_id long, part long, input_ids array<int>, loss_mask array<boolean>",
    )


def decode_conversations(formatted: DataFrame, codec: ChatCodec) -> DataFrame:
    """Decode each row of `format_conversations` into ``turns``, ``loss_text`` and ``text``."""
    broadcast_codec = WorkerCachedBroadcast(formatted.sparkSession, codec)
    turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
    result_type = pa.struct(
        {"turns": pa.list_(turn_type), "loss_text": pa.string(), "text": pa.string()}
    )

    @F.arrow_udf(
        "turns array<struct<role: string, text: string>>, loss_text string, text string"
    )
    def decode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch_ids, batch_masks in batches:
            for chunk in bounded_slices(batch_ids, _BATCH_IDS):
                (ids, offsets), (masks, _) = flatten_lists(
                    batch_ids[chunk]
                ), flatten_lists(batch_masks[chunk])
                ids_and_masks = np.split(ids, offsets[1:-1]), np.split(
                    masks, offsets[1:-1]
                )
                yield pa.array(
                    map(broadcast_codec.get().read, *ids_and_masks), result_type
                )

    parts = formatted.select(
        "conv_id", "part", decode("input_ids", "loss_mask").alias("read")
    )
    return parts.select("conv_id", "part", "read.*")


def _compute_digest(parts: Iterable[dict]) -> dict:
    """Compute hashes and totals over a conversation's ordered parts, one part at a time."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        if part["transcript"] is None:
            return part
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss_text"].encode())
        totals = {name: total + part[name] for name, total in totals.items()}
    return (
        part
        | totals
        | {"turns_sha256": turns_hash.hexdigest(), "loss_sha256": loss_hash.hexdigest()}
    )


def audit_conversations(
    formatted: DataFrame, codec: ChatCodec, part_turns: int = 512
) -> DataFrame:
    """Compute counts and hashes for reconciling the output with its source without the tokenizer.

    For each ``conv_id``: ``n_turns``; ``turns_sha256`` of every role and text, each followed by a
    line feed; ``loss_chars`` and ``loss_sha256`` of the unescaped text included in the loss; and
    ``formatted_chars`` of the full text. Text is shuffled only for conversations that may span
    multiple parts.
    """
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    transcript = F.array_join(lines, "")
    audit_cols = {
        "conv_id": F.col("conv_id"),
        "n_turns": F.size("turns").cast("long"),
        "turns_sha256": F.sha2(transcript, 256),
        "loss_chars": F.length("loss_text").cast("long"),
        "loss_sha256": F.sha2("loss_text", 256),
        "formatted_chars": F.length("text").cast("long"),
    }
    may_be_multipart = (F.col("part") > 0) | (F.size("turns") == part_turns)
    parts = decode_conversations(formatted, codec).select(
        *(column.alias(name) for name, column in audit_cols.items()),
        "part",
        F.when(may_be_multipart, transcript).alias("transcript"),
        F.when(may_be_multipart, F.col("loss_text")).alias("loss_text"),
    )

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _compute_digest(group)
            for _, group in groupby(rows, lambda row: row["conv_id"])
        )
        while chunk := list(islice(digests, _DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(merge_parts, from_arrow_schema(_DIGEST_SCHEMA))
