"""Helpers for building small test corpora. All text defined here is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Zwölf Boxkämpfer 😀\x00\x0b\x0c\u00a0\u2028 end\r\n",
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def read_input_records(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_random_words(count: int, seed: int) -> list[str]:
    """Generate random words with a negligible probability of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäé", k=7)) for _ in range(count)
    ]


def replace_words(words: list[str], indices: Iterable[int], seed: int) -> list[str]:
    """Return a copy of ``words`` with new random words at the given indices."""
    indices = list(indices)
    replacements = dict(
        zip(indices, generate_random_words(len(indices), seed + 1_000_000), strict=True)
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_no_python_or_shuffle(df: DataFrame) -> None:
    """Assert that the physical plan has no Python execution or exchange operators."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
