"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Reduce every text to its compact windows, and sort to find the signatures that recur.
2. Align each recurring window with its signature's first occurrence. Windows on the same
   diagonal, from any of the hashes, are merged into one candidate. A passage shared by a billion
   documents therefore yields a billion candidates rather than one per pair of documents.
3. Extract excerpts from the first occurrences and verify the candidates against them, both on
   their own diagonal and merged with neighbouring candidates from the same source.
4. A first occurrence may share a signature by chance and mask the true source. Passages whose
   signatures all have other occurrences too, and that had no exact match in step 3, are therefore
   resolved by a hash of all their words. Exact duplicates are never missed.
5. Verify windows that still have unmatched words against all other distinct earlier passages with
   the same signature, so a first occurrence cannot mask the source of a near-duplicate either.

Aggregates are materialized before being joined back, as only then can Spark split a skewed key.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.llm.arrays import (
    bounded_slices,
    interval_coverage,
    lengths_to_offsets,
    rebatch_by_size,
    find_true_runs,
    flatten_utf8,
)
from rxmill.llm.collisions import find_collision_candidates
from rxmill.llm.compact_windows import PassageRule
from rxmill.llm.expressions import temp_column_name, with_struct_fields
from rxmill.llm.passage_buckets import find_additional_passages
from rxmill.llm.words import Words
from rxmill.sources.scratch import release, stage

_BATCH_BYTES = 1 << 20
# Round excerpt boundaries to multiples of this many words, so many duplicates share few excerpts.
_GRID_STEP = 32
# A candidate's windows start within this many words of each other, which caps its excerpt length.
_SEGMENT_LENGTH = 2048

_FINDING_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "source": pa.int64(),
        "fingerprint": pa.int64(),
        "signature": pa.int64(),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def _compute_windows(texts: DataFrame, rule: PassageRule) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            words = Words.of(batch["text"])
            signatures, *positions = rule.windows(rule.shingles(words))
            rows = np.searchsorted(words.bounds, positions[0], side="right") - 1
            doc_positions = [
                (pos - words.bounds[rows]).astype(np.int32) for pos in positions
            ]
            yield pa.record_batch(
                [signatures.view(np.int64), batch["doc_id"].take(rows), *doc_positions],
                names=["signature", "doc_id", "first", "last", "anchor"],
            )

    schema = "signature long, doc_id long, first int, last int, anchor int"
    return texts.mapInArrow(extract_windows, schema)


def _match_windows(windows: DataFrame) -> DataFrame:
    """Align windows whose signature occurs in multiple documents with its first occurrence.

    A window is ``ambiguous`` unless that is the only other location where its passages could recur.
    A window that extends past its anchor represents multiple occurrences in repetitive text.
    """
    occurrences = F.when(F.col("last") > F.col("anchor"), 2).otherwise(1)
    first_occurrences = (
        windows.groupBy("signature")
        .agg(
            F.min(F.struct("doc_id", "anchor")).alias("origin"),
            F.max("doc_id").alias("latest"),
            (F.sum(occurrences) > 2).alias("ambiguous"),
        )
        .where(F.col("origin.doc_id") < F.col("latest"))
    )
    return windows.join(stage(first_occurrences), "signature").select(
        "signature",
        "doc_id",
        "first",
        "last",
        "anchor",
        "ambiguous",
        F.col("origin.doc_id").alias("source"),
        (F.col("origin.anchor") - F.col("anchor")).alias("shift"),
    )


def _find_candidates(matches: DataFrame, rule: PassageRule) -> DataFrame:
    """Find the word spans ``[begin, end)`` of a ``source`` that each document may duplicate."""
    begin = F.greatest(F.min("first") + F.col("shift") - rule.min_words, F.lit(0))
    end = F.max("last") + F.col("shift") + 2 * rule.min_words
    return (
        matches.where(F.col("source") < F.col("doc_id"))
        .groupBy("doc_id", "source", "shift", F.floor(F.col("first") / _SEGMENT_LENGTH))
        .agg(
            (F.floor(begin / _GRID_STEP) * _GRID_STEP).alias("begin"),
            (F.ceil(end / _GRID_STEP) * _GRID_STEP).alias("end"),
        )
    )


def _join_to_texts(texts: DataFrame, doc_metadata: DataFrame) -> DataFrame:
    """Join one metadata row per document to its text, using a hash join to avoid sorting texts."""
    return texts.join(doc_metadata.hint("shuffle_hash"), "doc_id")


def _extract_excerpts(
    texts: DataFrame, candidates: DataFrame, rule: PassageRule
) -> DataFrame:
    """Extract the ``shingles`` of each distinct source span that the candidates reference."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            words = Words.of(batch["text"])
            shingles = np.split(
                rule.shingles(words).astype(np.uint32), words.bounds[1:-1]
            )
            yield pa.RecordBatch.from_pylist(
                [
                    span
                    | {"shingles": doc_shingles[span["begin"] : span["end"]].tobytes()}
                    for doc_shingles, spans in zip(
                        shingles, batch["wanted"].to_pylist(), strict=True
                    )
                    for span in spans
                ]
            )

    requested_spans = F.collect_set(F.struct("source", "begin", "end")).alias("wanted")
    requests = candidates.groupBy(F.col("source").alias("doc_id")).agg(requested_spans)
    excerpts = _join_to_texts(texts, requests).mapInArrow(
        extract_shingles, "source long, begin long, end long, shingles binary"
    )
    return excerpts.distinct()


def _group_overlapping(
    candidates: list[dict], get_shift: Callable[[dict], int]
) -> list[list[dict]]:
    """Group candidates whose spans overlap or touch after being offset by ``get_shift``."""
    groups, max_end = [], 0
    for candidate in sorted(candidates, key=lambda c: c["begin"] + get_shift(c)):
        if not groups or candidate["begin"] + get_shift(candidate) > max_end:
            groups.append([])
        groups[-1].append(candidate)
        max_end = max(max_end, candidate["end"] + get_shift(candidate))
    return groups


def _find_cross_diagonal_passages(
    doc_shingles: np.ndarray,
    keep_mask: np.ndarray,
    candidates: list[dict],
    rule: PassageRule,
) -> Iterator[range]:
    """Find passages that span neighbouring candidates from one source, where words are unmatched."""
    for source_group in _group_overlapping(candidates, lambda c: c["shift"]):
        source_start = source_group[0]["begin"] + source_group[0]["shift"]
        buffer = bytearray()
        for candidate in source_group:
            overlap = len(buffer) - doc_shingles.itemsize * (
                candidate["begin"] + candidate["shift"] - source_start
            )
            buffer += candidate["shingles"][max(overlap, 0) :]
        source_shingles = np.frombuffer(buffer, np.uint32)
        for neighbours in _group_overlapping(source_group, lambda c: 0):
            start = max(neighbours[0]["begin"], 0)
            end = max(c["end"] for c in neighbours)
            query_shingles = doc_shingles[start:end]
            unmatched = keep_mask[start:end]
            if not unmatched.any():
                continue
            if (
                unmatched
                & rule.within_reach(
                    query_shingles,
                    np.isin(query_shingles, source_shingles) & (query_shingles > 0),
                )
            ).any():
                for span in rule.united(query_shingles, source_shingles):
                    yield range(start + span.start, start + span.stop)


def _verify_document(
    doc_shingles: np.ndarray,
    unresolved: np.ndarray,
    candidates: list[dict],
    rule: PassageRule,
) -> list[tuple[int, int, int]]:
    """Return a document's verified passages as (start, end, source) tuples.

    Exact matches are cleared from the ``unresolved`` mask in place.
    """
    passages, by_source = [], defaultdict(list)
    for candidate in candidates:
        if candidate["source"] is not None:
            start = max(candidate["begin"], 0)
            source_shingles = np.frombuffer(candidate["shingles"], np.uint32)[
                start - candidate["begin"] :
            ]
            query_shingles = doc_shingles[start : start + len(source_shingles)]
            similar_spans, exact_starts = rule.compare(
                query_shingles, source_shingles[: len(query_shingles)]
            )
            passages += [
                (start + span.start, start + span.stop, candidate["source"])
                for span in similar_spans
            ]
            unresolved[start + exact_starts] = False
            by_source[candidate["source"]].append(candidate)
    keep_mask = (
        interval_coverage(
            *np.array(passages, np.int64).reshape(-1, 3).T[:2], len(doc_shingles)
        )
        == 0
    )
    for source in sorted(by_source):
        for span in _find_cross_diagonal_passages(
            doc_shingles, keep_mask, by_source[source], rule
        ):
            keep_mask[span.start : span.stop] = False
            passages.append((span.start, span.stop, source))
    return sorted(set(passages))


class _AmbiguousWindows:
    """The ambiguous windows of a batch, with word offsets into its concatenated texts."""

    def __init__(self, windows: pa.Array, bounds: np.ndarray) -> None:
        self.rows = windows.value_parent_indices().to_numpy()
        self.size = bounds[-1]
        *edges, self.signatures = windows.flatten().flatten()
        begins, ends = (bounds[self.rows] + edge.to_numpy() for edge in edges)
        # An out-of-bounds window belongs to another text with the same id.
        limits = bounds[self.rows + 1]
        self.begins = np.minimum(begins, limits)
        self.ends = np.minimum(ends, limits)
        self.words_after = limits - ends

    def per_passage(self) -> np.ndarray:
        """Count the windows that contain the passage starting at each word."""
        return interval_coverage(self.begins, self.ends, self.size)

    def still_open(
        self, keep_mask: np.ndarray, rule: PassageRule
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the row indices and signatures of windows that still have unmatched words."""
        prefix_sums = lengths_to_offsets(keep_mask)
        tail = rule.min_words - 1
        is_unresolved = (
            prefix_sums.take(self.ends + tail, mode="clip") > prefix_sums[self.begins]
        )
        is_unresolved &= (self.words_after >= tail) & np.asarray(
            self.signatures.is_valid()
        )
        return self.rows[is_unresolved], self.signatures.filter(is_unresolved)


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return passages with either a verified ``source`` or a ``fingerprint`` to resolve later.

    Additional rows carry the ``signature`` of each window that still has unmatched words after
    comparison with the first occurrence.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            words = Words.of(batch["text"])
            shingles = rule.shingles(words).astype(np.uint32)
            bounds = words.bounds
            ambiguous = _AmbiguousWindows(batch["doubts"], bounds)
            verified = []
            unresolved = ambiguous.per_passage() >= rule.bands
            for row, doc_candidates in enumerate(batch["leads"].to_pylist()):
                doc_slice = slice(bounds[row], bounds[row + 1])
                passages = _verify_document(
                    shingles[doc_slice], unresolved[doc_slice], doc_candidates, rule
                )
                verified += [(row, *passage) for passage in passages]

            rows, starts, ends, sources = np.array(verified, np.int64).reshape(-1, 4).T
            yield build_findings(batch, rows, start=starts, end=ends, source=sources)
            coverage = interval_coverage(
                bounds[rows] + starts, bounds[rows] + ends, len(shingles)
            )
            rows, signatures = ambiguous.still_open(coverage == 0, rule)
            yield build_findings(batch, rows, signature=signatures)

            positions = np.flatnonzero(unresolved)
            rows = np.searchsorted(bounds, positions, side="right") - 1
            in_bounds = positions + rule.min_words <= bounds[rows + 1]
            hashes = words.run_hashes(positions[in_bounds], rule.min_words).view(
                np.int64
            )
            starts = (positions - bounds[rows])[in_bounds]
            ends = starts + rule.min_words
            yield build_findings(
                batch, rows[in_bounds], start=starts, end=ends, fingerprint=hashes
            )

    def build_findings(
        batch: pa.RecordBatch, rows: np.ndarray, **fields: np.ndarray
    ) -> pa.RecordBatch:
        key_columns = batch.select(["doc_id", "version"]).take(rows).columns
        columns = [
            fields.get(name, pa.nulls(len(rows))) for name in _FINDING_SCHEMA.names[2:]
        ]
        return pa.record_batch([*key_columns, *columns], schema=_FINDING_SCHEMA)

    is_ambiguous = F.col("source").isNull()
    candidate = F.when(
        ~is_ambiguous, F.struct("begin", "end", "source", "shift", "shingles")
    )
    ambiguous_window = F.when(is_ambiguous, F.struct("begin", "end", "signature"))
    doc_metadata = candidates.groupBy("doc_id").agg(
        F.collect_list(candidate).alias("leads"),
        F.collect_list(ambiguous_window).alias("doubts"),
    )
    return (
        _join_to_texts(texts, doc_metadata)
        .withColumn("version", F.xxhash64("text"))
        .mapInArrow(
            verify_batches, ", ".join(f"{name} long" for name in _FINDING_SCHEMA.names)
        )
    )


def _resolve_sources(findings: DataFrame) -> DataFrame:
    """Resolve each fingerprint to its earliest document, and drop rows with no earlier source."""
    unresolved = findings.where(F.col("fingerprint").isNotNull()).drop("source")
    first_occurrences = (
        unresolved.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("latest"))
        .where(F.col("source") < F.col("latest"))
    )
    combined = findings.unionByName(
        unresolved.join(stage(first_occurrences.drop("latest")), "fingerprint")
    )
    return combined.where(F.col("source") < F.col("doc_id")).drop(
        "fingerprint", "signature"
    )


def find_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule(), block_windows: int = 2048
) -> DataFrame:
    """Find the passages of each ``doc_id`` that duplicate a ``source`` with a smaller id.

    ``start`` and the exclusive ``end`` are 0-based word offsets, and passages may overlap.
    ``version`` is the ``xxhash64`` of the text, which distinguishes rows with the same id.

    ``block_windows`` limits how many windows a task compares at once. It does not affect which
    words are matched.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna()
    windows = stage(
        find_collision_candidates(_compute_windows(texts, rule), "signature", "doc_id")
    )
    matches = stage(_match_windows(windows))
    release(windows)

    candidates = stage(_find_candidates(matches, rule))
    aligned = candidates.join(
        _extract_excerpts(texts, candidates, rule), ["source", "begin", "end"]
    )
    doc_offsets = {name: F.col(name) - F.col("shift") for name in ("begin", "end")}
    ambiguous = matches.where("ambiguous")
    ambiguous_spans = ambiguous.selectExpr(
        "doc_id",
        "first AS begin",
        "last + 1 AS end",
        "IF(source < doc_id, signature, NULL) AS signature",
    )
    unverified = aligned.withColumns(doc_offsets).unionByName(
        ambiguous_spans, allowMissingColumns=True
    )
    findings = stage(_verify_candidates(texts, unverified, rule))
    resolved = stage(_resolve_sources(findings))

    unresolved_signatures = stage(findings.select("signature").dropna().distinct())
    release(candidates, findings)
    buckets = ambiguous.join(unresolved_signatures, "signature", "left_semi")
    passages = find_additional_passages(texts, buckets, resolved, rule, block_windows)
    release(matches, resolved, unresolved_signatures)
    return passages


def _remove_passages_batch(texts: pa.Array, passages: pa.Array) -> pa.Array:
    words, (data, offsets) = Words.of(texts), flatten_utf8(texts)
    results = []
    for row, doc_passages in enumerate(passages.to_pylist()):
        if doc_passages is None:
            results.append(None)
            continue
        start, end = words.bounds[row : row + 2]
        edges = np.array(
            [(passage["start"], passage["end"]) for passage in doc_passages]
        ).T
        removed = interval_coverage(*edges, end - start) > 0
        # Remove each word with its trailing whitespace. For a passage at the end of the text, also
        # remove the whitespace before it.
        word_offsets = np.concatenate(
            ([offsets[row]], words.starts[start + 1 : end], [offsets[row + 1]])
        )
        cleaned = b"".join(
            data[word_offsets[a] : word_offsets[b]]
            for a, b in zip(*find_true_runs(~removed), strict=True)
        )
        spans = list(zip(*find_true_runs(removed), strict=True))
        results.append((cleaned.rstrip() if removed[-1] else cleaned, spans))
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _remove_passages(text: Column, passages: Column) -> Column:
    @F.arrow_udf("text string, spans array<struct<start: long, end: long>>")
    def remove_passages_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, batch_passages in batches:
            for chunk in bounded_slices(texts, _BATCH_BYTES):
                yield _remove_passages_batch(texts[chunk], batch_passages[chunk])

    return remove_passages_udf(F.when(passages.isNotNull(), text), passages)


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove `find_repeated_passages` matches from each ``text``, keeping only first occurrences.

    All rows are preserved, and text outside the passages is unchanged. These columns are added,
    replacing any with the same names: ``removed_words``, ``removed_spans`` (``start`` and exclusive
    ``end`` word offsets in the original text) and ``source_ids`` (the passages' source documents).

    Word comparison ignores ASCII case and whitespace. Duplicates within one document are kept.
    Rows that share an id count as one document and are never each other's source. Null or short
    texts are unchanged. Rows with a null id are also unchanged and are never used as a source.
    """
    metadata_col = temp_column_name()
    result_col = temp_column_name()
    doc_metadata = (
        find_repeated_passages(documents, rule)
        .groupBy("doc_id", "version")
        .agg(
            F.collect_set(F.struct("start", "end")).alias("passages"),
            F.sort_array(F.collect_set("source")).alias("sources"),
        )
        .select(F.struct("*").alias(metadata_col))
    )
    is_same_text = F.xxhash64("text") == F.col(metadata_col)["version"]
    join_condition = (F.col("doc_id") == F.col(metadata_col)["doc_id"]) & is_same_text
    joined = documents.join(
        doc_metadata.hint("shuffle_hash"), join_condition, "left"
    ).withColumn(
        result_col, _remove_passages(F.col("text"), F.col(metadata_col)["passages"])
    )
    spans = F.coalesce(F.col(result_col)["spans"], F.array())
    zero = F.lit(0).cast("long")
    removed_words = F.aggregate(
        spans, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    summary = F.struct(
        removed_words.alias("removed_words"),
        spans.alias("removed_spans"),
        F.coalesce(F.col(metadata_col)["sources"], F.array()).alias("source_ids"),
    )
    cleaned = joined.withColumn("text", F.coalesce(F.col(result_col)["text"], "text"))
    return with_struct_fields(cleaned, summary).drop(metadata_col, result_col)
