"""Shuffle-free text encoding and decoding with a SentencePiece model.

Token ids match the ``sentencepiece`` library, which is only used to load the model and apply its
normalisation rules. Segmentation uses the batched search in `rxmill.llm.piece_lattice`.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from rxmill.llm.arrays import (
    WorkerCachedBroadcast,
    to_binary_array,
    bounded_slices,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    flatten_utf8,
)
from rxmill.llm.expressions import with_struct_fields
from rxmill.llm.piece_lattice import PieceLattice, to_code_points
from rxmill.llm.word_cache import CUT_BETWEEN, WordCache

_BATCH_BYTES = 4 << 20
_BATCH_IDS = 1 << 20
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_PieceType = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model built by `parse_model`, a few megabytes in size.

    Attributes:
        normalizer: The ``sentencepiece`` processor, used to normalise text.
        may_cut: Flags the byte pairs that no piece can span, where text is split into words.
        byte_ids: The token id of each byte, or None if byte fallback is disabled.
        surfaces: The bytes that each id decodes to.
        has_added_space: For each id, whether to strip its leading space at the start of a text.
    """

    normalizer: SentencePieceProcessor
    lattice: PieceLattice
    may_cut: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray | None
    surfaces: pa.Array
    has_added_space: np.ndarray
    cache: WordCache = field(default_factory=WordCache)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, without BOS or EOS. Null text yields an empty list."""
        normalized = [
            self.normalizer.normalize(text or "") for text in texts.to_pylist()
        ]
        encoded = self.cache.encode(
            pa.array(normalized, pa.string()), self.may_cut, self._segment
        )
        if self.byte_ids is not None:
            return encoded
        ids, offsets = flatten_lists(encoded)
        keep_mask = np.append(
            (ids != self.unknown_id) | (np.roll(ids, 1) != self.unknown_id), True
        )
        keep_mask[offsets] = True
        return to_list_array(
            ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]
        )

    def _segment(self, words: pa.Array) -> pa.Array:
        data, _ = flatten_utf8(words)
        code_points = to_code_points(data.tobytes().decode())
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        id_ending_at = np.empty(len(code_points), np.int32)
        for length in np.unique(lengths):
            positions = offsets[:-1][lengths == length, None] + np.arange(length)
            id_ending_at[positions] = self.lattice.segment(code_points[positions])

        counts = (id_ending_at >= 0).astype(np.int64)
        if self.byte_ids is None:
            return to_list_array(
                np.repeat(id_ending_at, counts), lengths_to_offsets(counts)[offsets]
            )
        unknown_positions = np.flatnonzero(id_ending_at == self.unknown_id)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        counts[unknown_positions] = sizes = np.diff(byte_offsets)[unknown_positions]
        ids = np.repeat(id_ending_at, counts)
        id_offsets = lengths_to_offsets(counts)
        fallback_bytes = data[concat_ranges(byte_offsets[unknown_positions], sizes)]
        ids[concat_ranges(id_offsets[unknown_positions], sizes)] = self.byte_ids[
            fallback_bytes
        ]
        return to_list_array(ids, id_offsets[offsets])

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of token ids to text.

        Null lists are treated as empty, null or out-of-range ids map to the unknown piece, and
        invalid UTF-8 is replaced with U+FFFD.
        """
        ids, offsets = flatten_lists(encoded)
        is_known = (ids >= 0) & (ids < len(self.surfaces))
        ids = np.where(is_known, ids, self.unknown_id).astype(np.int32)
        data, starts = flatten_utf8(self.surfaces.take(ids))
        first_nonempty = np.searchsorted(starts, starts[offsets[:-1]], side="right") - 1
        skips = np.append(self.has_added_space[ids], False)[first_nonempty].tolist()
        texts = zip(
            to_binary_array(data, starts[offsets]).to_pylist(), skips, strict=True
        )
        return pa.array(
            [text[skip:].decode(errors="replace") for text, skip in texts], pa.string()
        )


def _surface_bytes(piece: _PieceType, spec: TrainerSpec) -> bytes:
    if piece.type == _PieceType.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    surface_by_type = {
        _PieceType.NORMAL: piece.piece.replace(_SPACE_MARKER, " "),
        _PieceType.UNKNOWN: spec.unk_surface,
    }
    return surface_by_type.get(piece.type, "").encode()


def parse_model(serialized: bytes) -> PieceModel:
    """Parse the contents of a ``.model`` file. Executors do not need access to the file."""
    model = ModelProto.FromString(serialized)
    spec = model.trainer_spec
    piece_types = {piece.type for piece in model.pieces}
    if spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if (
        piece_types & {_PieceType.USER_DEFINED, _PieceType.UNUSED}
        or spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "user-defined pieces, unused pieces and suffix spaces are not supported"
        )

    processor = SentencePieceProcessor(model_proto=serialized)
    pieces = {
        p.piece: piece_id
        for piece_id, p in enumerate(model.pieces)
        if p.type == _PieceType.NORMAL
    }
    scores = np.array([piece.score for piece in model.pieces])
    may_cut = np.full((256, 256), CUT_BETWEEN, np.uint8)
    may_cut[:, _CONTINUATION_BYTES] = 0
    for left, right in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        may_cut[left, right] = 0
    byte_ids = np.array([processor[f"<0x{byte:02X}>"] for byte in range(256)])
    has_leading_space = np.array(
        [piece.piece.startswith(_SPACE_MARKER) for piece in model.pieces]
    )
    return PieceModel(
        normalizer=processor,
        lattice=PieceLattice(
            pieces, scores, processor.unk_id(), spec.model_type == TrainerSpec.BPE
        ),
        may_cut=may_cut,
        unknown_id=processor.unk_id(),
        byte_ids=byte_ids if spec.byte_fallback else None,
        surfaces=pa.array(
            [_surface_bytes(piece, spec) for piece in model.pieces], pa.large_binary()
        ),
        has_added_space=has_leading_space & model.normalizer_spec.add_dummy_prefix,
    )


def encode_texts(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each ``text`` in full, adding ``ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if decoding reproduces the text. It is false if normalisation changes
    the text or the text contains U+2581, SentencePiece's space marker. Null text is treated as
    empty and yields no ids. Rows are encoded independently, so null document ids and duplicate rows
    need no special handling. Existing columns with the same names as the outputs are overwritten.
    """
    broadcast_model = WorkerCachedBroadcast(documents.sparkSession, model)

    @F.arrow_udf("ids array<int>, n_tokens long, round_trips boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in bounded_slices(batch, _BATCH_BYTES):
                ids = broadcast_model.get().encode(batch[chunk])
                counts = pc.list_value_length(ids).cast(pa.int64())
                round_trips = pc.equal(
                    broadcast_model.get().decode(ids), batch[chunk].fill_null("")
                )
                fields = {"ids": ids, "n_tokens": counts, "round_trips": round_trips}
                yield pa.record_batch(fields).to_struct_array()

    return with_struct_fields(documents, encode("text"))


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into ``text`` using `PieceModel.decode`."""
    broadcast_model = WorkerCachedBroadcast(df.sparkSession, model)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in bounded_slices(batch, _BATCH_IDS):
                yield broadcast_model.get().decode(batch[chunk])

    return df.withColumn("text", decode("ids"))
