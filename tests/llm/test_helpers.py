"""Tests for the shared word hashing, rebatching and running total helpers."""

from itertools import accumulate

import pyarrow as pa
from hypothesis import given, strategies
from pyspark.sql import functions as F

from rxmill.llm.arrays import rebatch_by_size
from rxmill.llm.expressions import running_totals
from rxmill.llm.words import Words
from tests.llm.support import lower_ascii, split_words

TEXTS_STRATEGY = strategies.lists(
    strategies.none() | strategies.text("aAé\x00 \n", max_size=90)
)


@given(TEXTS_STRATEGY)
def test_hashes_match_iff_normalized_words_match(texts):
    texts = [*texts, "a" * 40, "A" * 40, "a" * 39 + "b"]
    actual = Words.of(pa.array(["skipped", *texts])[1:])
    words_per_text = [split_words(lower_ascii(text)) for text in texts]
    assert actual.bounds.tolist() == [0, *accumulate(map(len, words_per_text))]
    words = [word for text_words in words_per_text for word in text_words]
    pairs = set(zip(words, actual.hashes, strict=True))
    assert len(pairs) == len(set(words)) == len(set(actual.hashes))


@given(
    TEXTS_STRATEGY.filter(len),
    strategies.integers(1, 5),
    strategies.sampled_from([None, "group"]),
)
def test_rebatching_is_independent_of_input_batch_size(texts, batch_size, group_col):
    groups = [i // 3 for i in range(len(texts))]
    table = pa.table({"text": pa.array(texts, pa.string()), "group": groups})
    expected, actual = (
        list(rebatch_by_size(table.to_batches(n), 200, group_col))
        for n in (None, batch_size)
    )
    assert expected == actual and pa.Table.from_batches(actual) == table
    assert all(
        len(batch) <= 6 and (not group_col or len(batch) % 3 == 0)
        for batch in actual[:-1]
    )


def test_running_totals_accumulate_across_blocks(spark):
    rows = [(list(range(size)),) for size in (0, 1, 255, 256, 257, 1_000)]
    df = spark.createDataFrame(rows, "amounts array<int>")
    for amounts, totals in df.withColumn(
        "totals", running_totals(F.col("amounts"))
    ).collect():
        assert totals == list(accumulate(amounts))
