"""Report queries over a directory of corpus tables, each built on a single operator."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.llm import (
    licenses,
    near_duplicates,
    packing,
    passages,
    personal_data,
    quality,
    search,
)
from rxmill.llm.byte_pairs import BytePairEncoder, resolve_tokenizer_path
from rxmill.llm.license_rules import RULES
from rxmill.llm.minhash import SimilarityConfig
from rxmill.llm.pages.extraction import extract_main_text
from rxmill.llm.sentence_pieces import encode_texts, parse_model
from rxmill.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES

BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Phrases that the license report counts and labels, even when a longer match contains them.
_TRACKED_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return LABELS.read(spark, data_dir).where(F.col("quality") == 1).select("doc_id")


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    model = parse_model(
        Path(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)).read_bytes()
    )
    documents = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return encode_texts(documents, model).drop("text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    documents = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return passages.remove_repeated_passages(documents)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs that share 85% of their three-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, min_percent=85)
    return near_duplicates.find_near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), similarity
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 2,048 tokens."""
    encoder = BytePairEncoder(
        resolve_tokenizer_path(BYTE_PAIR_VOCABULARY, tokenizer_dir)
    )
    return packing.pack_documents(
        DOCUMENTS.read(spark, data_dir), encoder, with_ids=False
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, similarity to trusted documents and ``kept`` flag."""
    documents = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    log_ratios = quality.fit_log_ratios(documents, trusted_ids(spark, data_dir))
    return quality.assess_quality(documents, log_ratios).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(PAGES.read(spark, data_dir))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data as ``kind:start:end``, with counts of the core kinds.

    ``base_sha256`` digests the core kinds' spans, which do not depend on their context.
    """
    core_kinds = [recognizer.kind for recognizer in personal_data.CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(formatted, ",")

    return personal_data.find_personal_data(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and match statistics for three common phrases."""
    tracked_rule_ids = [
        i for i, rule in enumerate(RULES) if rule.pattern in _TRACKED_PHRASES
    ]
    base_matches = F.filter(
        "matches", lambda match: match["rule"].isin(tracked_rule_ids)
    )
    return licenses.scan_licenses(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.sort_array(F.array_union("labels", base_matches["label"])), ","
        ).alias("labels"),
        "score",
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, return the top 20 other embeddings by quantized inner product."""
    vector = search.quantize(F.col("embedding"))
    embeddings = EMBEDDINGS.read(spark, data_dir).withColumn("vector", vector)
    return search.top_k_search(
        embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )
