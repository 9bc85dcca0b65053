"""Removal of repeated passages, against listing every passage."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from rxmill.llm import queries
from rxmill.llm.arrays import interval_coverage
from rxmill.llm.compact_windows import PassageRule, find_wide_subtrees
from rxmill.llm.passage_buckets import _TileSearch
from rxmill.llm.passages import (
    _AmbiguousWindows,
    remove_repeated_passages,
    find_repeated_passages,
)
from rxmill.llm.words import Words
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_random_words,
    lower_ascii,
    split_words,
)
from tests.support.compare import assert_same_rows


def build_tree_recursively(values, left, right, width):
    if right - left + 1 < width:
        return []
    node = min(range(left, right + 1), key=values.__getitem__)
    node_windows = [
        (max(left, node - width + 1), node, min(right, node + width - 1))
    ] * (values[node] > 0)
    left_windows = build_tree_recursively(values, left, node - 1, width)
    return (
        left_windows
        + node_windows
        + build_tree_recursively(values, node + 1, right, width)
    )


def repeats_by_brute_force(texts, length):
    """For each text, return the word positions covered by a passage seen in an earlier text."""
    seen, repeats = set(), []
    for text in texts:
        words = split_words(lower_ascii(text))
        passages = [
            tuple(words[i : i + length]) for i in range(len(words) - length + 1)
        ]
        starts = [i for i, passage in enumerate(passages) if passage in seen]
        repeats.append({start + offset for start in starts for offset in range(length)})
        seen.update(passages)
    return repeats


def get_shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def are_similar(left, right):
    left = get_shingles(left)
    right = get_shingles(right)
    return len(left & right) >= 0.8 * len(left | right)


def make_shadowed_near_duplicates():
    """Build 50-word texts whose signatures first occur in a dissimilar text."""
    texts = []
    for seed in range(1_000, 1_400, 20):
        prefix = generate_random_words(40, seed)
        texts += [
            prefix + generate_random_words(10, seed + offset) for offset in range(1, 5)
        ]
        for offset, position in enumerate([40, 8, 20, 30], start=5):
            texts.append(replace_words(texts[-1], [position], seed + offset))
    return texts


def near_duplicates_by_brute_force(texts):
    """Return the indices of texts that share a signature with a similar earlier text."""
    rule = PassageRule()
    shingles_per_text = (
        rule.shingles(Words.of(pa.array([" ".join(words)]))) for words in texts
    )
    signatures = [
        set(rule.windows(shingles).signature) for shingles in shingles_per_text
    ]
    pairs = ((i, j) for i in range(len(texts)) for j in range(i))
    return {
        a
        for a, b in pairs
        if signatures[a] & signatures[b] and are_similar(texts[a], texts[b])
    }


def make_tiles(*buckets):
    """Build one tile per bucket of (shingles, kept), with each excerpt as both source and query."""
    rows = [
        {"tile": tile, "doc_id": doc_id, "version": tile, "begin": 0, "anchor": 0}
        | {"shingles": shingles.tobytes(), "kept": kept.tobytes() if is_query else None}
        for tile, bucket in enumerate(buckets)
        for is_query in (False, True)
        for doc_id, (shingles, kept) in enumerate(bucket)
    ]
    return pa.RecordBatch.from_pylist(rows)


def passages_by_brute_force(rule, *buckets):
    for tile, bucket in enumerate(buckets):
        for doc_id, (shingles, kept) in enumerate(bucket):
            kept = kept.copy()
            for source_id, (source_shingles, _) in enumerate(bucket[:doc_id]):
                for span in rule.repeats(shingles, source_shingles, 0):
                    if kept[span.start : span.stop].any():
                        kept[span.start : span.stop] = False
                        yield doc_id, tile, span.start, span.stop, source_id


def generate_mutated_excerpts(rng, rule):
    """Generate excerpts of one text with words replaced, inserted, deleted, repeated and moved."""
    vocabulary = generate_random_words(rng.choice([2, 6, 300]), 90)
    original = rng.choices(vocabulary, k=rng.randint(30, 50))
    bucket = []
    for _ in range(8):
        words = list(original)
        for _ in range(rng.randint(0, 4)):
            edit_start, copy_start, count = (
                rng.randrange(bound) for bound in (len(words), len(words), 7)
            )
            replacement = rng.choice(
                [rng.choices(vocabulary, k=count), words[copy_start:][:count]]
            )
            words[edit_start : edit_start + rng.randrange(4)] = replacement
        rotation = rng.choice([0, 0, rng.randrange(len(words))])
        shingles = rule.shingles(
            Words.of(pa.array([" ".join(words[rotation:] + words[:rotation])]))
        )
        shingles = shingles[: len(shingles) - rng.randrange(4)].astype(np.uint32)
        keep_probability = rng.choice([0.05, 0.3, 1])
        bucket.append(
            (shingles, np.array([rng.random() < keep_probability for _ in shingles]))
        )
    return bucket


def get_removed_positions(row):
    return {i for span in row.removed_spans for i in range(span.start, span.end)}


def collect_cleaned_rows(spark, texts, rule=PassageRule()):
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts)), rule
    )
    return sorted(cleaned_df.collect())


@given(
    strategies.lists(strategies.integers(0, 9), max_size=80), strategies.integers(1, 20)
)
def test_wide_subtrees_match_cartesian_tree(values, width):
    actual = list(
        zip(*find_wide_subtrees(np.array(values, np.uint32), width), strict=True)
    )
    assert actual == build_tree_recursively(values, 0, len(values) - 1, width)


def test_compact_windows_cover_each_passage_once_per_band():
    rule = PassageRule()
    words = Words.of(
        pa.array(
            [" ".join(generate_random_words(5_000, 1)), "too short", "ha " * 5_000]
        )
    )
    windows = rule.windows(rule.shingles(words))
    coverage = interval_coverage(windows.first, windows.last + 1, 10_002).tolist()
    assert coverage == [3] * 4_951 + [0] * 51 + [3] * 4_951 + [0] * 49
    assert len(windows.first) < 1_500


def test_finds_all_exact_repeats_despite_signature_collisions(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 90))) for _ in range(120)]
    texts += ["a " * 40, "a b " * 30, "c b " + "a b " * 9, "a " * 9]
    rows = collect_cleaned_rows(
        spark, texts, PassageRule(min_words=9, shingle_words=3, min_percent=100)
    )
    assert [get_removed_positions(row) for row in rows] == repeats_by_brute_force(
        texts, 9
    )


def test_removes_later_occurrences_and_preserves_other_text(spark):
    passage = generate_random_words(200, 3)
    long_passage = generate_random_words(30_000, 4)
    inserts = [
        passage,
        passage,
        [word.encode().upper().decode() for word in passage[10:60]],
        passage[10:59],
        replace_words(passage, [70, 140], 5),
        [*passage[:100], "inserted", *passage[100:]],
        long_passage,
        long_passage,
        *[passage[:60]] * 40,
    ]
    contexts = [generate_random_words(80, seed + 10) for seed in range(len(inserts))]
    texts = [
        " ".join(context[:40]) + "\n" + " ".join(insert + context[40:])
        for context, insert in zip(contexts, inserts, strict=True)
    ]
    for i, row in enumerate(collect_cleaned_rows(spark, texts)):
        if i in (0, 3, 6):
            assert (row.text, row.removed_words, row.source_ids) == (texts[i], 0, [])
        else:
            assert row.text == " ".join(contexts[i][:40]) + "\n" + " ".join(
                contexts[i][40:]
            )
            assert [tuple(span) for span in row.removed_spans] == [
                (40, 40 + len(inserts[i]))
            ]
            assert (
                min(row.source_ids) == (6 if i == 7 else 0) and max(row.source_ids) < i
            )


def test_finds_sources_despite_shared_prefixes_and_chained_edits(spark):
    texts = make_shadowed_near_duplicates()
    expected = near_duplicates_by_brute_force(texts)
    rows = collect_cleaned_rows(spark, map(" ".join, texts))
    assert len(expected) > 70
    assert {
        row.doc_id: row.text for row in rows if get_removed_positions(row)
    } == dict.fromkeys(expected, "")


def test_finds_sources_when_bucket_is_split_across_tiles(spark):
    texts = make_shadowed_near_duplicates()
    documents_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    rows = find_repeated_passages(documents_df, block_windows=2).collect()
    assert {row.doc_id for row in rows} == near_duplicates_by_brute_force(texts)
    assert all(are_similar(texts[row.doc_id], texts[row.source]) for row in rows)


def test_merges_short_matches_at_different_offsets_into_one_passage(spark):
    small_insert_source = generate_random_words(96, 50)
    rotation_source = generate_random_words(90, 51)
    large_insert_source = generate_random_words(96, 52)
    deletion_source = generate_random_words(102, 53)
    pairs = [
        (
            small_insert_source,
            small_insert_source[:48]
            + generate_random_words(6, 54)
            + small_insert_source[48:],
        ),
        (rotation_source, rotation_source[45:] + rotation_source[:45]),
        (deletion_source, deletion_source[:48] + deletion_source[54:]),
        (
            large_insert_source,
            large_insert_source[:48]
            + generate_random_words(15, 55)
            + large_insert_source[48:],
        ),
    ]
    assert [are_similar(*pair) for pair in pairs] == [True, True, True, False]
    texts = [
        " ".join(
            generate_random_words(30, 60 + i)
            + words
            + generate_random_words(30, 80 + i)
        )
        for i, words in enumerate(words for pair in pairs for words in pair)
    ]
    spans = [
        list(map(tuple, row.removed_spans))
        for row in collect_cleaned_rows(spark, texts)
    ]
    assert spans == [[], [(30, 132)], [], [(30, 120)], [], [(30, 126)], [], []]


@given(
    strategies.lists(
        strategies.tuples(strategies.integers(1, 60), strategies.integers(1, 20))
    )
)
def test_count_filter_has_no_false_negatives(runs):
    rule = PassageRule(min_words=12, shingle_words=3)
    shingles = [start + offset for start, length in runs for offset in range(length)]
    query, source = (
        np.array([*values, 0, 0], np.uint32) for values in (shingles, range(1, 50))
    )
    candidate_mask = rule.within_reach(query, np.isin(query, source) & (query > 0))
    assert all(
        candidate_mask[span.start : span.stop].all()
        for span in rule.repeats(query, source, 0)
    )


@settings(deadline=None)
@given(
    strategies.integers(),
    strategies.integers(1, 3),
    strategies.sampled_from([50, 80, 100]),
)
def test_tile_search_matches_brute_force(seed, shingle_words, min_percent):
    rng = random.Random(seed)
    rule = PassageRule(12, shingle_words, min_percent)
    buckets = [generate_mutated_excerpts(rng, rule) for _ in range(3)]
    actual = _TileSearch(make_tiles(*buckets), rule).passages()
    assert list(actual) == list(passages_by_brute_force(rule, *buckets))


def test_skips_pairwise_verification_for_copies_just_below_threshold(monkeypatch):
    rule = PassageRule()
    original = generate_random_words(150, 91)
    bucket = []
    for seed in range(200):
        words = replace_words(original, [0, 20, 60, 100, 120, 140], seed)
        words[60:60] = generate_random_words(20 if seed < 100 else 0, 2_000 + seed)
        shingles = rule.shingles(Words.of(pa.array([" ".join(words)]))).astype(
            np.uint32
        )
        bucket.append((shingles, np.arange(len(shingles)) == 60))
    calls, original_repeats = [], PassageRule.repeats
    monkeypatch.setattr(
        PassageRule, "repeats", lambda *args: calls.append(1) or original_repeats(*args)
    )
    matches = list(_TileSearch(make_tiles(bucket), rule).passages())
    assert [(row[0], row[-1]) for row in matches] == [
        (doc_id, 100) for doc_id in range(101, 200)
    ]
    assert len(calls) == len(matches)


def test_batched_windows_do_not_cross_document_boundaries():
    window_type = pa.struct(dict.fromkeys(["begin", "end", "signature"], pa.int64()))
    windows = [
        [(0, 2, 7), (3, 8, 8), (20, 21, 9)],
        [],
        [(0, 1, 10), (1, 2, None), (2, 3, 11)],
    ]
    ambiguous = _AmbiguousWindows(
        pa.array(windows, pa.list_(window_type)), np.array([0, 5, 6, 11])
    )
    assert ambiguous.per_passage().tolist() == [1, 1, 0, 1, 1, 0, 1, 1, 1, 0, 0]
    rows, signatures = ambiguous.still_open(
        np.isin(range(11), [3, 5, 9]), PassageRule(3, 1)
    )
    assert (rows.tolist(), signatures.to_pylist()) == ([0, 2], [7, 11])


def test_report_removes_all_exact_repeats_and_only_repeats(spark, medium_dir):
    def to_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    texts = dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in support.read_input_records(medium_dir)
        )
    )
    words_by_id = {
        doc_id: split_words(lower_ascii(text)) for doc_id, text in texts.items()
    }
    rows = sorted(queries.documents_without_repeats(spark, medium_dir).collect())
    for row, exact_repeats in zip(
        rows, repeats_by_brute_force(texts.values(), 50), strict=True
    ):
        removed, original = get_removed_positions(row), split_words(texts[row.doc_id])
        assert exact_repeats <= removed
        assert split_words(row.text) == [
            word for i, word in enumerate(original) if i not in removed
        ]
        assert all(source_id < row.doc_id for source_id in row.source_ids)
        source_shingles = set().union(
            *(to_shingles(words_by_id[source_id]) for source_id in row.source_ids)
        )
        for start, end in row.removed_spans:
            span_shingles = to_shingles(words_by_id[row.doc_id][start:end])
            assert end - start >= 50 and len(
                span_shingles & source_shingles
            ) >= 0.8 * len(span_shingles)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text, other_text = (" ".join(generate_random_words(60, seed)) for seed in (6, 7))
    unchanged = [
        (None, text),
        (1, text),
        (1, text),
        (2, other_text),
        *enumerate(EDGE_CASE_TEXTS * 2, start=10),
    ]
    documents_df = make_documents_df(
        spark, [*unchanged, (2, text), (3, f"Own  words. {text} \n")]
    )
    documents_df = documents_df.withColumns(
        dict.fromkeys(["version", "removed_words"], F.lit("mine"))
    )
    cleaned_df = remove_repeated_passages(documents_df).select(
        "doc_id", "text", "version", "removed_words"
    )
    changed = [(2, "", "mine", 60), (3, "Own  words.", "mine", 60)]
    assert_same_rows(cleaned_df, [(*row, "mine", 0) for row in unchanged] + changed)


def test_empty_input_returns_no_rows(spark):
    assert collect_cleaned_rows(spark, []) == []
