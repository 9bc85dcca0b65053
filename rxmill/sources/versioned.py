"""A keyed Parquet table with atomic commits.

Each write goes to a new folder, then publishes a small manifest mapping each partition to its
folders. Readers use the latest manifest. Only partitions with changed rows are rewritten.
Concurrent writers are not supported.
"""

import json
from collections import deque
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.operators.joins import join_null_safe
from rxmill.sources import files
from rxmill.sources.inline import inline_table
from rxmill.sources.scratch import scratch_scope, stage
from rxmill.sources.tables import Table

_PARTITION_COLUMN = "part"
_BUCKETS_PER_PARTITION = 16

# A partition is compacted once appends have spread it across this many folders.
MOST_FOLDERS = 32

# Deduplicates to one row per key. The result must not depend on row order or repeated rows.
Resolver = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    batch: str | None = None
    partitions: dict[str, list[str]] = field(default_factory=dict)

    @property
    def scattered(self) -> set[str]:
        """The partitions that are due for compaction."""
        return {
            name
            for name, folders in self.partitions.items()
            if len(folders) >= MOST_FOLDERS
        }


def _manifest_file_name(version: int) -> str:
    return f"{version:010}.json"


class VersionedTable:
    """A versioned Parquet table that is empty until its first write.

    Args:
        table: The schema and primary key. Key comparisons are null-safe.
        partition_by: A date or integer partition expression. Choose one that co-locates rows that
            change together, such as those of the same month.
        keys_stay_put: Set only if ``partition_by`` depends on the key alone. Enables partition
            pruning for key lookups.
        kept_versions: If set, the number of recent versions to retain. Data written by this
            instance is deleted once none of them reference it. Data from earlier runs is never
            deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        partition_by: Column | None = None,
        keys_stay_put: bool = False,
        kept_versions: int | None = None,
    ):
        self.spark = spark
        self.table = table
        partition_value = (
            F.lit("all") if partition_by is None else partition_by.cast("string")
        )
        self._partition = F.coalesce(partition_value, F.lit("none")).alias(
            _PARTITION_COLUMN
        )
        self._is_partitioned = partition_by is not None
        self._data = f"{path}/data"
        self._manifests = f"{path}/manifests"
        self._keys_stay_put = keys_stay_put
        self._kept_versions = kept_versions
        self._written: set[str] = set()
        self._retired: deque[set[str]] = deque()
        self._last_seen = _Manifest()
        for folder in (self._data, self._manifests):
            files.make_folder(spark, folder)

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        return self._current().version

    @property
    def last_batch(self) -> str | None:
        """The batch ID of the latest commit, used to resume after a restart."""
        return self._current().batch

    def read(self) -> DataFrame:
        """Return the current rows as an immutable snapshot, valid while its version is retained."""
        manifest = self._current()
        return self._read(manifest, manifest.partitions)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the existing rows whose key appears in ``rows``."""
        manifest = self._current()
        partitions = (
            self._partitions_of(rows) if self._keys_stay_put else manifest.partitions
        )
        return self._by_key(self._read(manifest, partitions), rows, "left_semi")

    def changes(
        self, rows: DataFrame, deduplicate: Resolver, is_staged: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows a batch would insert or update, and the existing rows they supersede.

        Unchanged keys appear in neither result. The batch is read once into a staged copy, unless
        ``is_staged`` is set, in which case it is read in place.
        """
        incoming_df = self.table.conform(rows)
        if not self._current().partitions:
            initial_df = stage(deduplicate(incoming_df))
            return initial_df, initial_df.limit(0)
        if not is_staged:
            incoming_df = stage(deduplicate(incoming_df))
        existing_df = stage(deduplicate(self.matching(incoming_df)))
        keys = self.table.key
        row_struct = F.struct(*self.table.columns)
        latest_df = deduplicate(existing_df.unionByName(incoming_df)).select(
            *keys, row_struct.alias("new")
        )
        joined_df = join_null_safe(
            latest_df, existing_df.select(*keys, row_struct.alias("old")), keys, "left"
        )
        changed_df = stage(
            joined_df.where(~F.col("new").eqNullSafe(F.col("old"))).select("new", "old")
        )
        return changed_df.select("new.*"), changed_df.where(
            F.col("old").isNotNull()
        ).select("old.*")

    def replace(self, rows: DataFrame, batch: str | None = None) -> None:
        """Overwrite all rows, preserving the table's declared schema."""
        manifest = self._current()
        self._commit(manifest, self.table.conform(rows), manifest.partitions, batch)

    def append(self, rows: DataFrame, deduplicate: Resolver | None = None) -> None:
        """Append rows without checking keys. Existing data is rewritten only for compaction.

        If the rows are versions that are deduplicated on read, pass the same function as
        ``deduplicate`` to drop outdated versions during compaction.
        """
        manifest = self._current()
        partitions_to_compact = manifest.scattered
        compacted_df = self._read(manifest, partitions_to_compact)
        compacted_df = deduplicate(compacted_df) if deduplicate else compacted_df
        self._commit(
            manifest,
            compacted_df.unionByName(self.table.conform(rows)),
            partitions_to_compact,
        )

    def upsert(
        self,
        rows: DataFrame,
        displaced: DataFrame | None = None,
        batch: str | None = None,
    ) -> None:
        """Insert ``rows``, which must be unique by key, replacing existing rows with the same keys.

        If an update can move a row to another partition, pass all superseded rows as
        ``displaced``. Only their keys are then looked up, and partitions with no removed rows are
        appended to. Both DataFrames may be evaluated several times, so checkpoint them first.
        """
        manifest = self._current()
        rows = self.table.conform(rows)
        deletes_df = rows if displaced is None else displaced
        affected_partitions = self._partitions_of(deletes_df)
        if affected_partitions or not rows.isEmpty():
            partitions_to_rewrite = affected_partitions | manifest.scattered
            unchanged_df = self._by_key(
                self._read(manifest, partitions_to_rewrite), deletes_df, "left_anti"
            )
            self._commit(
                manifest, unchanged_df.unionByName(rows), partitions_to_rewrite, batch
            )
        elif batch is not None:
            self._publish(_Manifest(manifest.version + 1, batch, manifest.partitions))

    def merge(
        self, rows: DataFrame, deduplicate: Resolver, is_staged: bool = False
    ) -> None:
        """Insert new keys and resolve conflicts with existing rows using ``deduplicate``.

        Merges are order-independent and idempotent: replaying a batch writes nothing. See
        `changes` for ``is_staged``.
        """
        with scratch_scope(self.spark):
            upserts_df, superseded_df = self.changes(rows, deduplicate, is_staged)
            # Stage superseded rows separately so reads skip the upserts and joins use actual size.
            self.upsert(upserts_df, stage(superseded_df))

    def superseded_folders(self) -> list[str]:
        """List old data folders the current version does not use, for a retention job to delete.

        Nothing is deleted here, since a reader may still be on an older version.
        """
        manifest = self._current()
        active_folders = set(self._folders(manifest, manifest.partitions))
        data_folders = (
            f"{self._data}/{commit_dir.name}/{partition_dir.name}"
            for commit_dir in files.list_folder(self.spark, self._data)
            if int(commit_dir.name.partition("-")[0]) <= manifest.version
            for partition_dir in files.list_folder(
                self.spark, f"{self._data}/{commit_dir.name}"
            )
        )
        return [folder for folder in data_folders if folder not in active_folders]

    def _current(self) -> _Manifest:
        """Find the latest manifest by exponential search, which relies on contiguous versions."""
        version, stride = self._last_seen.version, 1
        while stride:
            if files.exists(
                self.spark, f"{self._manifests}/{_manifest_file_name(version + stride)}"
            ):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version > self._last_seen.version:
            text = files.read_text(
                self.spark, f"{self._manifests}/{_manifest_file_name(version)}"
            )
            self._last_seen = _Manifest(**json.loads(text))
        return self._last_seen

    def _by_key(self, existing_df: DataFrame, rows: DataFrame, how: str) -> DataFrame:
        return join_null_safe(
            existing_df, rows.select(*self.table.key).distinct(), self.table.key, how
        )

    def _partitions_of(self, rows: DataFrame) -> set[str]:
        return {name for (name,) in rows.select(self._partition).distinct().collect()}

    def _folders(self, manifest: _Manifest, partitions: Collection[str]) -> list[str]:
        return [
            f"{self._data}/{folder}/{_PARTITION_COLUMN}={name}"
            for name in partitions
            for folder in manifest.partitions.get(name, [])
        ]

    def _read(self, manifest: _Manifest, partitions: Collection[str]) -> DataFrame:
        if folders := self._folders(manifest, partitions):
            return files.read_parquet(self.spark, self.table.schema, *folders)
        return inline_table(self.spark, [], self.table.schema)

    def _commit(
        self,
        manifest: _Manifest,
        rows: DataFrame,
        replaced_partitions: Collection[str],
        batch: str | None = None,
    ) -> None:
        """Commit a version that adds ``rows`` and drops the old data in ``replaced_partitions``."""
        version = manifest.version + 1
        commit_dir = f"{version:010}-{uuid4().hex[:8]}"
        output_df = rows.select(*self.table.columns, self._partition)
        if self._is_partitioned:
            # Rebalance to coalesce a small partition into one file and split a large one over tasks.
            bucket = F.pmod(F.hash(*self.table.key), F.lit(_BUCKETS_PER_PARTITION))
            bucketed_df = output_df.withColumn("_lane", bucket)
            output_df = bucketed_df.hint("rebalance", _PARTITION_COLUMN, "_lane").drop(
                "_lane"
            )
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self._data}/{commit_dir}"
        )

        partitions = {
            name: folders
            for name, folders in manifest.partitions.items()
            if name not in replaced_partitions
        }
        for entry in files.list_folder(self.spark, f"{self._data}/{commit_dir}"):
            name = entry.name.removeprefix(f"{_PARTITION_COLUMN}=")
            partitions[name] = [*partitions.get(name, []), commit_dir]
        new_manifest = _Manifest(version, batch, partitions)
        self._publish(new_manifest)
        if self._kept_versions:
            self._expire(manifest, new_manifest)

    def _expire(self, previous: _Manifest, latest: _Manifest) -> None:
        old_folders, new_folders = (
            set(self._folders(m, m.partitions)) for m in (previous, latest)
        )
        self._retired.append(self._written - new_folders)
        self._written = (self._written & new_folders) | (new_folders - old_folders)
        if len(self._retired) >= self._kept_versions:
            for folder in self._retired.popleft():
                files.remove_own_folder(self.spark, folder)
                commit_dir = folder.rpartition("/")[0]
                if not files.list_folder(self.spark, commit_dir):
                    files.remove_own_folder(self.spark, commit_dir)

    def _publish(self, manifest: _Manifest) -> None:
        name = _manifest_file_name(manifest.version)
        files.publish_text(
            self.spark, self._manifests, name, json.dumps(asdict(manifest))
        )
