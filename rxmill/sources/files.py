"""Path, directory listing and marker file utilities for any Hadoop-compatible file system."""

import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rxmill.jvm import resolve_hadoop_path

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")

# Marker and temporary files that Spark, Hadoop and desktop systems create alongside the data.
_MARKER_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_draft-\w+|\.spark-staging-.*|\..*\.crc|\.DS_Store"
)


@dataclass(frozen=True, order=True)
class FolderEntry:
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet data from the given paths without glob expansion."""
    return spark.read.schema(schema).parquet(*map(literal, paths))


def stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a streaming reader that discovers new files recursively.

    With the default ``maxFileAge``, Spark silently skips files over a week older than the newest.
    """
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in this run."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def list_folder(spark: SparkSession, path: str) -> list[FolderEntry]:
    """List a directory's entries sorted by name, excluding markers such as ``_SUCCESS``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no such folder: {path}")
    entries = (
        FolderEntry(status.getPath().getName(), status.isDirectory())
        for status in fs.listStatus(hadoop_path)
    )
    return sorted(
        entry for entry in entries if not _MARKER_PATTERN.fullmatch(entry.name)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    fs, temp_path = resolve_hadoop_path(spark, f"{folder}/_draft-{uuid4().hex}")
    _, target_path = resolve_hadoop_path(spark, f"{folder}/{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"another writer has created {folder}/{name}")
