"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory of the corpus tables.
Cheap filters run first. Masking runs after deduplication, since masks would make distinct texts
look like duplicates, and packing runs last.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.llm.byte_pairs import BytePairEncoder, resolve_tokenizer_path
from rxmill.llm.near_duplicates import drop_near_duplicates
from rxmill.llm.packing import pack_documents
from rxmill.llm.passages import remove_repeated_passages
from rxmill.llm.personal_data import mask_personal_data
from rxmill.llm.quality import assess_quality, fit_log_ratios
from rxmill.llm.queries import BYTE_PAIR_VOCABULARY, trusted_ids
from rxmill.llm.tables import DOCUMENTS
from rxmill.sources.scratch import release, stage_result


def _with_updated_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENTS.columns
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or unlike those labelled as high quality."""
    log_ratios = fit_log_ratios(docs, trusted_ids(spark, sf_dir))
    return assess_quality(docs, log_ratios).where("kept").select(*DOCUMENTS.columns)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's smallest id.

    Documents with no words or a null id are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENTS.columns))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that become empty.

    Texts that were already null or empty pass through unchanged.
    """
    cleaned = remove_repeated_passages(docs)
    return _with_updated_char_count(
        cleaned.where((F.col("removed_words") == 0) | (F.col("text") != ""))
    )


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind. Every row stays."""
    return _with_updated_char_count(mask_personal_data(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its chunks, with their ids, into sequences of 2,048 tokens."""
    return pack_documents(
        docs, BytePairEncoder(resolve_tokenizer_path(BYTE_PAIR_VOCABULARY))
    )


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_private_spans),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet in shared storage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = stage_result(spark, partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs
