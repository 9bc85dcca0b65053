"""Score document quality using text statistics and similarity to a set of trusted documents.

Similarity is the importance weight of Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023). Unigrams and bigrams are hashed into buckets, one multinomial over
the buckets is fitted to the trusted documents and one to the whole corpus, and a document's score
is the mean log ratio of the two over its n-grams.

Everything is a SQL expression and no text is shuffled: one pass counts buckets, a second scores.
"""

import json
import math
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.llm.expressions import (
    let,
    to_char_class,
    null_to_empty,
    temp_column_name,
    with_struct_fields,
)

_SYMBOL = r"[#*$%&|<>]"
# Runs of punctuation are separate tokens because they are a strong quality signal.
_TOKEN = f"[^{to_char_class(string.whitespace + string.punctuation)}]+|[{to_char_class(string.punctuation)}]+"
_POSITION_BITS = 31


def _ngram_buckets(text: Column, num_buckets: int) -> Column:
    """Return the hash bucket of each unigram and bigram in the text."""

    def to_buckets(unigrams: Column) -> Column:
        bigrams = F.transform(
            unigrams, lambda token, i: F.hash(token, F.get(unigrams, i + 1))
        )
        return F.transform(
            F.concat(unigrams, bigrams), lambda ngram: ngram.bitwiseAND(num_buckets - 1)
        )

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    return let(F.transform(tokens, lambda token: F.hash(token)), to_buckets)


def fit_log_ratios(
    documents: DataFrame,
    trusted_ids: DataFrame,
    bucket_bits: int = 14,
    max_trusted: int = 250_000,
    pseudo_count: float = 10.0,
) -> list[float]:
    """Compute each bucket's log probability ratio between the trusted documents and the corpus.

    Args:
        documents: ``doc_id`` and ``text``. Every row counts towards the corpus.
        trusted_ids: ``doc_id`` of known high-quality documents. Null, duplicate and unmatched ids
            do not contribute. Without any trusted text, all log ratios are 0.
        bucket_bits: The model has ``2 ** bucket_bits`` buckets, which alone determines its size.
        max_trusted: Maximum number of ids used to fit the target distribution, sampled by hash.
            This bounds the size of the only broadcast.
        pseudo_count: Additive smoothing for each bucket of the target, and of the corpus scaled to
            the target's size, so that low-count buckets are neutral.
    """
    num_buckets = 1 << bucket_bits
    sample = trusted_ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"))
    trusted_flags = F.broadcast(
        sample.limit(max_trusted).withColumn("trusted", F.lit(True))
    )
    counts = (
        documents.select("doc_id", "text")
        .join(trusted_flags, "doc_id", "left")
        .select(
            "trusted",
            _ngram_buckets(null_to_empty("text"), num_buckets).alias("ngrams"),
        )
        # A plain explode would make Spark tokenize a second time to filter out empty arrays.
        .select("trusted", F.explode_outer("ngrams").alias("bucket"))
        .where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count("trusted").alias("target"), F.count("*").alias("corpus"))
        .collect()
    )
    scale = sum(row.target for row in counts) / max(
        sum(row.corpus for row in counts), 1
    )
    log_ratios = [0.0] * num_buckets
    for bucket, target_count, corpus_count in counts:
        ratio = (target_count + pseudo_count) / (scale * corpus_count + pseudo_count)
        log_ratios[bucket] = round(math.log(ratio), 4)
    return log_ratios


def mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    """Return the mean log-likelihood ratio per n-gram, or 0 if the text has no tokens."""
    lookup = F.from_json(F.lit(json.dumps(list(log_ratios))), "array<double>")
    return let(
        _ngram_buckets(text, len(log_ratios)),
        lambda buckets: F.aggregate(
            buckets, F.lit(0.0), lambda acc, bucket: acc + lookup[bucket]
        )
        / F.greatest(F.size(buckets), F.lit(1)),
    )


def _words(text: Column) -> Column:
    for char in string.whitespace.strip(" "):
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _sorted_trigram_keys(words: Column) -> Column:
    """Return sorted keys that pack each word trigram's hash (high bits) and position (low bits)."""
    word_hashes = F.transform(words, lambda word: F.xxhash64(word))

    def build_keys(hashes: Column) -> Column:
        def pack_key(third_hash: Column, i: Column) -> Column:
            return (
                F.shiftleft(
                    F.xxhash64(hashes[i], hashes[i + 1], third_hash), _POSITION_BITS
                )
                + i
            )

        return F.transform(F.slice(hashes, 3, F.size(hashes)), pack_key)

    return F.sort_array(let(word_hashes, build_keys))


def _filter_adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    def is_duplicate(items: Column, item: Column, i: Column) -> Column:
        return (key(item) == key(F.get(items, i + 1))) | (
            key(item) == key(F.get(items, i - 1))
        )

    return let(
        sorted_items,
        lambda items: F.filter(items, lambda item, i: is_duplicate(items, item, i)),
    )


def _count_repeated_words(words: Column, trigram_keys: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers is far cheaper than sorting strings, so only trigrams whose
    `_sorted_trigram_keys` share a hash are compared as text.
    """

    def key_to_trigram(key: Column) -> Column:
        pos = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        trigram = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(trigram.alias("window"), pos.alias("at"))

    candidates = _filter_adjacent_duplicates(
        trigram_keys, lambda key: F.shiftright(key, _POSITION_BITS)
    )
    trigrams = F.sort_array(F.transform(candidates, key_to_trigram))
    starts = _filter_adjacent_duplicates(trigrams, lambda entry: entry["window"])["at"]
    covered_positions = F.flatten(
        F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.size(F.array_distinct(covered_positions))


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add counts for detecting fragments, symbol noise and repetition in ``text``.

    Words are separated by ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line) and ``n_repeat_words`` (words in trigrams that occur more than once).
    """
    text = null_to_empty("text")
    words_col = temp_column_name()
    keys_col = temp_column_name()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.concat_ws("", words_col)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(F.col(words_col), F.col(keys_col)),
    }
    with_words = documents.withColumn(words_col, _words(text))
    # A separate projection lets the sort use codegen; inside a lambda it would be interpreted.
    with_keys = with_words.withColumn(keys_col, _sorted_trigram_keys(F.col(words_col)))
    stats = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    return with_struct_fields(with_keys, stats).drop(words_col, keys_col)


def assess_quality(
    documents: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the counts of `with_text_statistics`, then ``base_failed``, ``kept`` and ``log_ratio``.

    A document fails the base rules if it is too short or too repetitive. It is kept if it passes
    them and its `mean_log_ratio` reaches ``min_log_ratio``. Trusted text scores about 0 or more.

    Rows are evaluated independently regardless of length or id, so duplicates get the same result.
    Null text is treated as empty and fails. Existing columns with the same names are replaced.
    """
    text = null_to_empty("text")
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    failed = (F.col("n_words") < min_words) | too_repetitive

    def build_result(score: Column) -> Column:
        passed = ~failed & (score >= min_log_ratio)
        return F.struct(
            failed.alias("base_failed"), passed.alias("kept"), score.alias("log_ratio")
        )

    with_stats = with_text_statistics(documents)
    return with_struct_fields(
        with_stats, let(mean_log_ratio(text, log_ratios), build_result)
    )
