"""Verify windows against every distinct earlier passage with the same signature.

Windows are bucketed by signature. Every window is a candidate source, and those with words not
yet marked for removal are also queries. Identical sources are deduplicated, keeping the earliest.
Sources and queries are hash-partitioned into blocks, and each (query block, source block) pair
forms a tile, which covers every pair without materializing a list of them. Within a tile,
`passage_bounds` uses shingle counts to prune pairs that cannot match, so few verifications are
wasted.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.llm.arrays import (
    interval_coverage,
    differs_from_previous,
    lengths_to_offsets,
    rebatch_by_size,
    flatten_utf8,
)
from rxmill.llm.compact_windows import PassageRule
from rxmill.llm.passage_bounds import ShingleIndex
from rxmill.llm.words import Words
from rxmill.operators.skew import spread_by
from rxmill.sources.scratch import release, stage

_BATCH_BYTES = 1 << 20
# Approximate number of query shingles that share one index lookup.
_GROUP_SHINGLES = 1 << 13
# Approximate number of shingles per batch of pairs when computing bounds.
_PAIR_SHINGLES = 1 << 18

# Queries, sources and positions, in the format `ShingleIndex.reach_of_pairs` expects.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]

_MEMBER_SCHEMA = pa.schema(
    dict.fromkeys(["signature", "doc_id", "version", "begin", "anchor"], pa.int64())
    | dict.fromkeys(["shingles", "kept"], pa.binary())
)
_PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "version", "start", "end", "source"], pa.int64())
)


def _to_integer_tuples(rows: pa.Array) -> list[list[tuple]]:
    """Convert lists of integer structs to tuples, many times faster than Arrow's own conversion."""
    fields = (field.to_numpy().tolist() for field in rows.flatten().flatten())
    tuples = list(zip(*fields, strict=True))
    return [
        tuples[a:b]
        for a, b in pairwise(lengths_to_offsets(rows.value_lengths().to_numpy()))
    ]


def _build_bucket_members(
    texts: DataFrame, windows: DataFrame, known_passages: DataFrame, rule: PassageRule
) -> DataFrame:
    """Extract the ``shingles`` and ``kept`` word mask around each window, from word ``begin``."""

    def build_document_members(doc_shingles: np.ndarray, doc: dict) -> Iterator[tuple]:
        removed_spans = [
            span for version, *span in doc["found"] if version == doc["version"]
        ]
        keep_mask = (
            interval_coverage(
                *np.array(removed_spans, np.int64).reshape(-1, 2).T, len(doc_shingles)
            )
            == 0
        )
        for signature, first, last, anchor, source in doc["windows"]:
            begin = max(first - rule.min_words, 0)
            end = last + 2 * rule.min_words
            is_query = (
                source < doc["doc_id"]
                and keep_mask[first : last + rule.min_words].any()
            )
            # An out-of-bounds window belongs to another text with the same id.
            if last + rule.min_words <= len(doc_shingles):
                location = (
                    signature,
                    doc["doc_id"],
                    doc["version"],
                    begin,
                    anchor - begin,
                )
                yield *location, doc_shingles[begin:end].tobytes(), (
                    keep_mask[begin:end].tobytes() if is_query else None
                )

    def extract_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES // 4):
            words = Words.of(batch["text"])
            shingles = np.split(
                rule.shingles(words).astype(np.uint32), words.bounds[1:-1]
            )
            docs = batch.select(["doc_id", "version"]).to_pylist()
            for name in ("windows", "found"):
                for doc, values in zip(
                    docs, _to_integer_tuples(batch[name]), strict=True
                ):
                    doc[name] = values
            members = list(
                chain.from_iterable(map(build_document_members, shingles, docs))
            )
            yield pa.RecordBatch.from_struct_array(
                pa.array(members, pa.struct(_MEMBER_SCHEMA))
            )

    window = F.struct("signature", "first", "last", "anchor", "source").alias("window")
    passages = known_passages.select(
        "doc_id", F.struct("version", "start", "end").alias("passage")
    )
    doc_metadata = (
        windows.select("doc_id", window)
        .unionByName(passages, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.collect_list("window").alias("windows"),
            F.collect_set("passage").alias("found"),
        )
        .where(F.size("windows") > 0)
    )
    columns = "signature long, doc_id long, version long, begin long, anchor long"
    return (
        texts.join(doc_metadata.hint("shuffle_hash"), "doc_id")
        .withColumn("version", F.xxhash64("text"))
        .mapInArrow(extract_members, f"{columns}, shingles binary, kept binary")
    )


def _assign_roles(members: DataFrame) -> DataFrame:
    """Return the queries, plus the earliest source of each distinct passage with null ``kept``."""
    min_doc_id = F.min("doc_id").alias("doc_id")
    sources = members.groupBy("signature", "anchor", "shingles").agg(min_doc_id)
    return members.where(F.col("kept").isNotNull()).unionByName(
        sources, allowMissingColumns=True
    )


def _count_blocks(roles: DataFrame, block_windows: int) -> DataFrame:
    """Count the query blocks (``seekers``) and source blocks (``holders``) in each bucket.

    Buckets that need at most one block of each are omitted.
    """

    def count_blocks_where(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) / block_windows)

    is_query = F.col("kept").isNotNull()
    counts = count_blocks_where(is_query).alias("seekers"), count_blocks_where(
        ~is_query
    ).alias("holders")
    return (
        roles.groupBy("signature")
        .agg(*counts)
        .where(F.greatest("seekers", "holders") > 1)
    )


def _build_tiles(roles: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Cross each bucket's query and source blocks, sorting tiles sources first, then by id."""
    is_query = F.col("kept").isNotNull()
    query_blocks, source_blocks = (
        F.greatest(name, F.lit(1)) for name in ("seekers", "holders")
    )
    block = F.pmod(
        F.xxhash64("doc_id", "shingles"),
        F.when(is_query, query_blocks).otherwise(source_blocks),
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_query, source_blocks).otherwise(query_blocks) - 1
    )
    block_pair = F.when(is_query, F.array(block, "partner")).otherwise(
        F.array("partner", block)
    )
    replicated = (
        roles.join(block_counts, "signature", "left")
        .withColumn("partner", F.explode(partner_blocks))
        .select(
            F.xxhash64("signature", block_pair).alias("tile"), *_MEMBER_SCHEMA.names[1:]
        )
    )
    return spread_by(replicated, "tile").sortWithinPartitions(
        "tile", is_query, "doc_id"
    )


def _required_shingle_mask(unmatched: np.ndarray, rule: PassageRule) -> np.ndarray:
    """Mark the shingles of which a source must contain at least one.

    These are all shingles except those within the longest run that has no unmatched words.
    """
    edges = np.concatenate(
        ([-1], unmatched.nonzero()[0], [len(unmatched) + rule.shingle_words - 1])
    )
    longest_gap = (edges[1:] - edges[:-1]).argmax()
    required = np.ones(len(unmatched), bool)
    required[
        edges[longest_gap] + 1 : max(edges[longest_gap + 1] - rule.shingle_words + 1, 0)
    ] = False
    return required


def _next_true_index(mask: np.ndarray) -> np.ndarray:
    """Return the first true index at or after each position, or ``len(mask)`` if there is none."""
    indices = np.where(mask, np.arange(len(mask)), len(mask))
    return np.minimum.accumulate(indices[::-1])[::-1]


def _batch_pairs(pairs: Iterator[_Pairs]) -> Iterator[_Pairs]:
    """Combine small chunks of pairs from several queries into batches, preserving order."""
    buffer, size = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        size += len(chunk[-1])
        if 2 * size >= _PAIR_SHINGLES:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, size = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))


class _TileSearch:
    """Search a batch of complete tiles for source passages that cover unmatched query words."""

    def __init__(self, batch: pa.RecordBatch, rule: PassageRule) -> None:
        self.batch, self.rule = batch, rule
        self.tiles = batch["tile"].to_numpy()
        self.ids = batch["doc_id"].to_numpy()
        self.anchors = batch["anchor"].to_numpy()
        self.holds = batch["kept"].is_null().to_numpy(zero_copy_only=False)
        data, offsets = flatten_utf8(batch["shingles"])
        shingles = data.view(np.uint32)
        bounds = offsets // 4
        self.index = ShingleIndex(
            shingles, bounds, self.tiles, self.ids, self.holds, rule
        )

        self.wanted = np.zeros(len(shingles), bool)
        self.wanted[np.repeat(~self.holds, np.diff(bounds))] = flatten_utf8(
            batch["kept"]
        )[0]
        _, starts, ends = self.index.reach_of_seekers()
        self.wanted &= interval_coverage(starts, ends, len(shingles)) > 0
        self.next_wanted = _next_true_index(self.wanted)

    def passages(self) -> Iterator[tuple]:
        """Yield `_PASSAGE_SCHEMA` rows, attributing each word to its earliest match in the tile."""
        for queries, sources, positions in _batch_pairs(self._pairs()):
            shifts = self.anchors[sources] - self.anchors[queries]
            spans = self.index.reach_of_pairs(queries, sources, shifts, positions)
            while len(
                (spans := spans.where(self.next_wanted[spans.starts] < spans.ends)).rows
            ):
                pair = spans.rows.min()
                yield from self._verified(queries[pair], sources[pair])
                spans = spans.where(spans.rows > pair)

    def _groups(self) -> Iterator[tuple[np.ndarray, range]]:
        """Yield groups of same-tile queries that could still match, with the tile's sources."""
        bounds = self.index.bounds
        is_new_tile = differs_from_previous(self.tiles)
        source_starts = np.flatnonzero(is_new_tile)
        source_ends = source_starts + np.add.reduceat(self.holds, source_starts)
        queries = np.flatnonzero(np.logical_or.reduceat(self.wanted, bounds[:-1]))
        tiles = np.cumsum(is_new_tile)[queries] - 1
        size_bins = lengths_to_offsets(np.diff(bounds)[queries])[:-1] // _GROUP_SHINGLES
        group_starts = np.flatnonzero(
            differs_from_previous(tiles) | differs_from_previous(size_bins)
        )
        for start, end in pairwise([*group_starts, len(queries)]):
            yield queries[start:end], range(
                source_starts[tiles[start]], source_ends[tiles[start]]
            )

    def _pairs(self) -> Iterator[_Pairs]:
        """Pair each query with its earlier sources in id order while it has unmatched words."""
        index = self.index
        for queries, sources in self._groups():
            shared_terms = [
                index.terms[excerpt][index.known[excerpt]]
                for excerpt in map(index.part, queries)
            ]
            terms = np.sort(np.concatenate(shared_terms))
            terms = terms[differs_from_previous(terms)]
            table = index.places(terms, sources)
            counts = self.ids[sources.start : sources.stop].searchsorted(
                self.ids[queries]
            )
            for query, query_terms, num_earlier in zip(
                queries, shared_terms, counts, strict=True
            ):
                term_rows = terms.searchsorted(query_terms)
                yield from self._pairs_of(
                    query, sources.start, table[:, :num_earlier], term_rows
                )

    def _pairs_of(
        self, query: int, first_source: int, table: np.ndarray, term_rows: np.ndarray
    ) -> Iterator[_Pairs]:
        """Yield one query's pairs. ``table[term_rows]`` has the positions of its known shingles."""
        excerpt = self.index.part(query)
        is_shared = self.index.known[excerpt]
        unmatched = self.wanted[excerpt]
        candidates = (
            table[term_rows[_required_shingle_mask(unmatched, self.rule)[is_shared]]]
            .any(0)
            .nonzero()[0]
        )
        chunk_size = max(_PAIR_SHINGLES // len(is_shared), 1)
        for offset in range(0, len(candidates), chunk_size):
            chunk = candidates[offset : offset + chunk_size]
            positions = np.zeros((len(is_shared), len(chunk)), table.dtype)
            positions[is_shared] = table[term_rows, chunk[0] : chunk[-1] + 1].take(
                chunk - chunk[0], 1
            )
            yield np.full(len(chunk), query), first_source + chunk, positions.T.ravel()
            if not unmatched.any():
                return

    def _verified(self, query: int, source: int) -> Iterator[tuple]:
        """Verify a pair, yielding the passages that cover unmatched words and marking them matched."""
        excerpt = self.index.part(query)
        shingles = self.index.shingles
        query_shingles = shingles[excerpt]
        source_shingles = shingles[self.index.part(source)]
        unmatched = self.wanted[excerpt]
        for span in self.rule.repeats(
            query_shingles, source_shingles, self.anchors[source] - self.anchors[query]
        ):
            if unmatched[span.start : span.stop].any():
                unmatched[span.start : span.stop] = False
                self.next_wanted[excerpt] = excerpt.start + _next_true_index(unmatched)
                version, begin = (
                    self.batch[name][query].as_py() for name in ("version", "begin")
                )
                start, end = begin + span.start, begin + span.stop
                yield self.ids[query], version, start, end, self.ids[source]


def find_additional_passages(
    texts: DataFrame,
    windows: DataFrame,
    known_passages: DataFrame,
    rule: PassageRule,
    block_windows: int,
) -> DataFrame:
    """Return ``known_passages`` plus those found by comparing ``windows`` within each bucket."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(
            batches, _BATCH_BYTES, together="tile", weighed="shingles"
        ):
            passages = list(_TileSearch(batch, rule).passages())
            yield pa.RecordBatch.from_struct_array(
                pa.array(passages, pa.struct(_PASSAGE_SCHEMA))
            )

    members = stage(_build_bucket_members(texts, windows, known_passages, rule))
    roles = _assign_roles(members)
    block_counts = stage(_count_blocks(roles, block_windows))
    schema = ", ".join(f"{name} long" for name in _PASSAGE_SCHEMA.names)
    passages = stage(
        known_passages.unionByName(
            _build_tiles(roles, block_counts).mapInArrow(search_tiles, schema)
        )
    )
    release(members, block_counts)
    return passages
