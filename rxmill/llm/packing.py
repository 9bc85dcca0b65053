"""Pack documents, ordered by id, into fixed-capacity token sequences.

Splitting the token stream every ``capacity`` tokens needs no padding but truncates sentences;
splitting only at document boundaries avoids truncation but needs a lot of padding. Dynamic
programming minimises padding plus split penalties, in time linear in the number of candidates.

The corpus is divided into batches of consecutive documents, several megabytes each, which are
packed independently. The overhead is one partially filled sequence in over a thousand. Batch
boundaries depend only on the data, so the output is deterministic across task retries and clusters.
"""

import zlib
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.llm.arrays import (
    ROW_OVERHEAD_BYTES,
    WorkerCachedBroadcast,
    flatten_lists,
    to_list_array,
    concat_ranges,
    rebatch_by_size,
)
from rxmill.llm.byte_pairs import BytePairEncoder
from rxmill.operators.ordered import with_running_total
from rxmill.sources.scratch import release, stage

# Larger corpora get larger shards, so the list of shard boundaries never exceeds one megabyte.
_MAX_SHARDS = 1 << 17
_SEQUENCE_BITS = 32
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids array<int>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Split penalties are measured in padding tokens.

    Attributes:
        end_id: End-of-document token id. Splitting after it has no penalty.
        sentence_penalty: Penalty for splitting at the end of a sentence or line.
        truncation_penalty: Penalty for splitting mid-sentence.
        truncation_step: Number of tokens between candidate splits within a sentence.
    """

    capacity: int = 2048
    end_id: int = 1
    sentence_penalty: int = 8
    truncation_penalty: int = 32
    truncation_step: int = 16


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Select the minimum-cost splits, at most ``capacity`` apart, from ascending positions.

    The first and last positions are always included. A window from i to j costs its padding,
    capacity - (j - i), plus the penalty of j. The best predecessor of j is therefore the i within
    range that minimises cost(i) + i, a sliding-window minimum tracked with a monotonic queue.
    """
    queue = deque([(positions[0], positions[0], 0)])
    predecessors = [0] * len(positions)
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - capacity:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        cost = min_cost + capacity + penalties[index]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _candidate_splits(
    ends_sentence: np.ndarray, doc_bounds: np.ndarray, rule: PackingConfig
) -> tuple[Sequence[int], Sequence[int]]:
    penalties = np.full(len(ends_sentence) + 1, -1, np.int32)
    penalties[1:][ends_sentence] = rule.sentence_penalty
    penalties[doc_bounds] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    step = min(rule.truncation_step, rule.capacity)
    counts = (np.diff(boundaries) - 1) // step
    truncations = np.repeat(boundaries[:-1], counts) + step * concat_ranges(
        np.ones_like(counts), counts
    )
    penalties[truncations] = rule.truncation_penalty
    positions = np.flatnonzero(penalties >= 0)
    return memoryview(positions), memoryview(penalties[positions])


class _Packer:
    def __init__(
        self, encoder: BytePairEncoder, rule: PackingConfig, with_ids: bool
    ) -> None:
        self._encoder = encoder
        self._rule = rule
        self._with_ids = with_ids
        unquoted = (token.rstrip(b"\"')]") for token in encoder.token_bytes())
        self._ends_sentence = np.array(
            [t.endswith((b".", b"!", b"?", b"\n")) for t in unquoted]
        )

    def pack(self, batch: pa.RecordBatch, first_sequence_id: int) -> pa.RecordBatch:
        ids, offsets = flatten_lists(self._encoder.encode(batch["text"]))
        ends_sentence = np.insert(self._ends_sentence[ids], offsets[1:], False)
        ids = np.insert(ids, offsets[1:], self._rule.end_id).astype("<i4", copy=False)
        doc_bounds = offsets + np.arange(len(offsets))
        positions, penalties = _candidate_splits(ends_sentence, doc_bounds, self._rule)
        splits = np.array(
            find_optimal_splits(positions, penalties, self._rule.capacity)
        )

        piece_bounds = np.union1d(splits, doc_bounds)
        starts, ends = piece_bounds[:-1], piece_bounds[1:]
        doc_indices = np.searchsorted(doc_bounds, starts, side="right") - 1
        sequence_indices = np.searchsorted(splits, starts, side="right") - 1
        piece_tokens = to_list_array(ids, piece_bounds)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts - doc_bounds[doc_indices],
                "length": ends - starts,
                "ids_crc32": [
                    zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)
                ],
                "doc_tokens": np.diff(doc_bounds)[doc_indices],
                "sequence_id": first_sequence_id + sequence_indices,
                "offset": starts - splits[sequence_indices],
                "ids": (
                    piece_tokens
                    if self._with_ids
                    else pa.nulls(len(doc_indices), piece_tokens.type)
                ),
            }
        )


def _compute_shard_boundaries(texts: DataFrame, run_bytes: int) -> np.ndarray:
    """Return the starting ``doc_id`` of each shard after the first, balancing shards by size."""
    size_col = F.sum(F.zeroifnull(F.octet_length("text")) + ROW_OVERHEAD_BYTES).alias(
        "bytes"
    )
    sizes = stage(texts.groupBy("doc_id").agg(size_col))
    total_bytes = sizes.agg(F.zeroifnull(F.sum("bytes"))).first()[0]
    shard_bytes = max(run_bytes, -(-total_bytes // _MAX_SHARDS))
    cumulative = with_running_total(
        sizes, [], [F.col("doc_id")], F.col("bytes"), "through"
    )
    shard = F.floor((F.col("through") - F.col("bytes")) / shard_bytes).alias("shard")
    first_ids = (
        cumulative.groupBy(shard).agg(F.min("doc_id").alias("first")).where("shard > 0")
    )
    boundaries = np.sort(first_ids.toArrow()["first"].to_numpy())
    release(sizes)
    return boundaries


def pack_documents(
    documents: DataFrame,
    encoder: BytePairEncoder,
    rule: PackingConfig = PackingConfig(),
    with_ids: bool = True,
    run_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece (a document's span in a sequence).

    Each row has the ``doc_id``, the piece's ``start`` within the document's ``doc_tokens`` tokens,
    its ``length``, its ``sequence_id``, its ``offset`` in that sequence, the CRC-32 of its token
    ids as little-endian 32-bit integers and, if ``with_ids`` is true, the token ``ids``. Sequence
    ids increase monotonically with document order but are not consecutive.

    A null or empty ``text`` yields only the end-of-document token, and a long one spans multiple
    sequences. No rows are dropped: null ids sort first, and rows with duplicate ids are ordered by
    text. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    boundaries = _compute_shard_boundaries(texts, run_bytes)
    packer = WorkerCachedBroadcast(spark, _Packer(encoder, rule, with_ids))

    @F.arrow_udf("int")
    def assign_shard(doc_ids: pa.Array) -> pa.Array:
        shards = np.searchsorted(
            boundaries, doc_ids.fill_null(0).to_numpy(), side="right"
        )
        return pa.array(
            shards * doc_ids.is_valid().to_numpy(zero_copy_only=False), pa.int32()
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = None
        for batch in rebatch_by_size(batches, run_bytes):
            if next_sequence_id is None:
                next_sequence_id = batch["shard"][0].as_py() << _SEQUENCE_BITS
            pieces = packer.get().pack(batch, next_sequence_id)
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    pieces = (
        texts.withColumn("shard", assign_shard("doc_id"))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )
    return pieces if with_ids else pieces.drop("ids")


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of `pack_documents` into one training row per ``sequence_id``.

    ``input_ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two.
    ``piece_offsets`` marks the positions where the attention mask should reset.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.array_repeat(F.lit(pad_id), pad_length.cast("int"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(F.flatten("pieces.ids"), padding).alias("input_ids"),
        F.col("pieces.offset").alias("piece_offsets"),
    )
