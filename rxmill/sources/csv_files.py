"""Directories of CSV files with headers, whose columns are read by position as strings.

Each logical file is either a regular file or a ``file_name=<name>`` partition directory of part
files, each with its own header.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.sources import files
from rxmill.sources.inline import inline_table
from rxmill.sources.scratch import checkpoint, release

# Holds the raw text of a record with too few or too many fields; null for a valid record.
CORRUPT_RECORD_COLUMN = "malformed_record"

# RFC 4180 quoting, with leading and trailing whitespace preserved.
CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A random null sentinel matches no data, so missing fields are null and quoted empty ones stay empty.
# Column pruning is disabled so the field count is validated whichever columns a query selects.
_READ_OPTIONS = {
    **CSV_FORMAT,
    "nullValue": uuid4().hex,
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "columnPruning": "false",
    "recursiveFileLookup": "true",
}

_FILE_PARTITION_PREFIX = "file_name="
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


class UnreadableFolderError(ValueError):
    """Raised when a directory contains an entry that cannot be read as one of its CSV files."""


def _partition_folder_name(file_name: str) -> str:
    encoded = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: quote(match[0], safe=""), file_name
    )
    return _FILE_PARTITION_PREFIX + (encoded or _HIVE_DEFAULT_PARTITION)


def _percent_decode(text: Column) -> Column:
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)


def _file_name() -> Column:
    """Extract a record's logical file name from its source URI."""
    path = F.col("_metadata.file_path")
    parent = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return (
        F.when(parent == _FILE_PARTITION_PREFIX + _HIVE_DEFAULT_PARTITION, "")
        .when(
            parent.startswith(_FILE_PARTITION_PREFIX),
            _percent_decode(_percent_decode(F.substring_index(parent, "=", -1))),
        )
        .otherwise(_percent_decode(F.substring_index(path, "/", -1)))
        .alias("file_name")
    )


@dataclass(frozen=True)
class CsvFolder:
    """A directory of CSV files that share the same ``columns``. Header rows are skipped on read.

    Attributes:
        splittable: Set only if no field contains a line break, so files can be split across tasks.
            Otherwise a single task reads each file, and large files should arrive as part files.
    """

    spark: SparkSession
    path: str
    columns: Sequence[str]
    splittable: bool = False

    @property
    def _schema(self) -> str:
        return ", ".join(
            f"{name} string" for name in (*self.columns, CORRUPT_RECORD_COLUMN)
        )

    @property
    def _options(self) -> dict[str, str | bool]:
        return {**_READ_OPTIONS, "multiLine": not self.splittable}

    def _entry_by_name(self) -> dict[str, str]:
        entries = {}
        for entry in files.list_folder(self.spark, self.path):
            name = entry.name
            if entry.is_folder:
                if not name.startswith(_FILE_PARTITION_PREFIX):
                    raise UnreadableFolderError(
                        f"{self.path}/{name} is not a CSV file or a folder of its pieces"
                    )
                name = (
                    ""
                    if name == _FILE_PARTITION_PREFIX + _HIVE_DEFAULT_PARTITION
                    else unquote(name.removeprefix(_FILE_PARTITION_PREFIX))
                )
            if name in entries:
                raise UnreadableFolderError(
                    f"{self.path} holds {name} both whole and in pieces"
                )
            entries[name] = entry.name
        return entries

    def names(self) -> list[str]:
        """Return the sorted logical file names in the directory."""
        return sorted(self._entry_by_name())

    def read(self, file_names: Collection[str] | None = None) -> DataFrame:
        """Read the given files (all by default), adding `CORRUPT_RECORD_COLUMN` and ``file_name``.

        Raises:
            UnreadableFolderError: If a regular file's name starts with ``_`` or ``.``, since Spark
                would silently skip it.
        """
        entries = self._entry_by_name()
        file_names = entries.keys() if file_names is None else set(file_names)
        if missing := file_names - entries.keys():
            raise FileNotFoundError(
                f"{self.path} has no file {', '.join(sorted(missing))}"
            )
        if hidden := sorted(
            name for name in file_names if entries[name].startswith(("_", "."))
        ):
            raise UnreadableFolderError(
                f"rename {', '.join(hidden)}: Spark cannot read hidden files"
            )
        if not file_names:
            return inline_table(self.spark, [], f"{self._schema}, file_name string")
        paths = [files.literal(f"{self.path}/{entries[name]}") for name in file_names]
        df = self.spark.read.schema(self._schema).options(**self._options).csv(paths)
        return df.select("*", _file_name())

    def stream(self) -> DataFrame:
        """Stream incoming files recursively, with the columns of `read` plus ``file_path``."""
        reader = files.stream_reader(self.spark, self._schema).options(**self._options)
        return reader.csv(self.path).select("*", _file_name(), "_metadata.file_path")

    def write(self, df: DataFrame, file_names: Collection[str]) -> None:
        """Overwrite each given file with the rows matching its ``file_name``, keeping other files.

        Output is written as part files, so no target may already exist as a regular file.
        """
        files.make_folder(self.spark, self.path)
        entries = self._entry_by_name()
        existing_files = entries.keys() & set(file_names)
        if regular_files := sorted(
            name for name in existing_files if entries[name] == name
        ):
            raise FileExistsError(
                f"{self.path} holds {', '.join(regular_files)} as a plain file"
            )
        # Checkpoint the listing, since Spark treats two listings of the same paths as identical.
        old_part_files = (
            checkpoint(self._pieces(existing_files)) if existing_files else None
        )
        writer = df.select(*self.columns, "file_name").write.partitionBy("file_name")
        writer.options(**CSV_FORMAT, partitionOverwriteMode="dynamic").csv(
            self.path, "overwrite"
        )

        # Dynamic partition overwrite skips empty partitions, which would leave stale data in place.
        empty_files = set(file_names) - set(self.names())
        if existing_files:
            stale_df = (
                self._pieces(existing_files)
                .intersect(old_part_files)
                .select("file_name")
                .distinct()
            )
            empty_files.update(name for (name,) in stale_df.collect())
            release(old_part_files)
        for name in empty_files:
            header_writer = (
                df.select(*self.columns).limit(0).write.options(**CSV_FORMAT)
            )
            header_writer.csv(
                f"{self.path}/{_partition_folder_name(name)}", "overwrite"
            )

    def _pieces(self, file_names: Collection[str]) -> DataFrame:
        """List the ``path`` and ``file_name`` of each existing part file of the given files."""
        partition_paths = [
            files.literal(f"{self.path}/{_partition_folder_name(name)}")
            for name in file_names
        ]
        part_files = self.spark.read.load(
            partition_paths, "binaryFile", recursiveFileLookup=True
        )
        return part_files.select("path", _file_name())
