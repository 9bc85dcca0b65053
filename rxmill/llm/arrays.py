"""Helpers for the numpy and Arrow code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")

# Added to each row's estimated size, so that batches of empty texts are bounded too.
ROW_OVERHEAD_BYTES = 64


class WorkerCachedBroadcast(Generic[Value]):
    """A broadcast model that each Python worker deserializes once and reuses across tasks."""

    MAX_BYTES = 256 << 20

    def __init__(self, spark: SparkSession, value: Value) -> None:
        pickled = cloudpickle.dumps(value)
        if len(pickled) > self.MAX_BYTES:
            raise ValueError(
                f"a model of {len(pickled)} bytes is too large to broadcast"
            )
        self._shared = spark.sparkContext.broadcast({"pickled": pickled})

    def get(self) -> Value:
        """Return this worker's cached copy, deserializing it on first use."""
        cache = self._shared.value
        if "loaded" not in cache:
            cache["loaded"] = cloudpickle.loads(cache["pickled"])
        return cache["loaded"]


def release_unused_memory() -> None:
    """Return memory freed by Arrow and numpy to the operating system.

    Their allocators retain it otherwise, and Spark reuses its Python workers. A worker would then
    hold its largest batch's memory for the rest of the application, even while idle.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def interval_coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open intervals that cover each position below ``size``."""
    clipped = (np.minimum(np.maximum(bounds, 0), size) for bounds in (starts, ends))
    start_counts, end_counts = (
        np.bincount(bounds, minlength=size + 1) for bounds in clipped
    )
    return (start_counts - end_counts).cumsum()[:size]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    padded = np.concatenate(([False], mask, [False]))
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def permutation_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each of which permutes well-mixed 32-bit hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
    )
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets. Nulls are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def _estimate_row_sizes(rows: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(rows.type) else pc.binary_length
    )
    return length_fn(rows).fill_null(0).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES


def bounded_slices(rows: pa.Array, size: int) -> Iterator[slice]:
    """Split texts or lists into slices of about ``size`` bytes or values, plus at most one row."""
    starts = np.flatnonzero(
        differs_from_previous(
            lengths_to_offsets(_estimate_row_sizes(rows))[:-1] // size
        )
    )
    return (slice(start, end) for start, end in pairwise([*starts.tolist(), len(rows)]))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    size: int,
    together: str | None = None,
    weighed: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, emitting a batch as soon as its ``weighed`` column reaches ``size`` bytes.

    Batch boundaries depend only on the rows, not on the input batching. Consecutive rows with the
    same value in the ``together`` column are never split. Unused memory is released between input
    batches.
    """
    buffered, buffered_size = [], 0
    for batch in filter(len, batches):
        release_unused_memory()
        cumulative_sizes = (
            np.cumsum(_estimate_row_sizes(batch[weighed])) + buffered_size
        )
        is_boundary = np.ones(len(batch), bool)
        if together:
            is_boundary = differs_from_previous(batch[together].to_numpy())
            is_boundary[:1] = (
                not buffered or buffered[-1][together][-1] != batch[together][0]
            )
        boundaries = np.flatnonzero(is_boundary)
        size_before = np.concatenate(([buffered_size], cumulative_sizes))[boundaries]
        emitted_rows = 0
        emitted_size = 0
        while (split_idx := np.searchsorted(size_before, emitted_size + size)) < len(
            boundaries
        ):
            yield pa.concat_batches(
                [*buffered, batch[emitted_rows : boundaries[split_idx]]]
            )
            buffered = []
            emitted_rows = boundaries[split_idx]
            emitted_size = size_before[split_idx]
        buffered.append(batch[emitted_rows:])
        buffered_size = cumulative_sizes[-1] - emitted_size
    if buffered:
        yield pa.concat_batches(buffered)
    release_unused_memory()
