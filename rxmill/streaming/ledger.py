"""Incremental aggregation over the latest version of each key."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.operators.quality import union_all
from rxmill.sources.versioned import Resolver, VersionedTable


class IncrementalAggregator:
    """Maintains running totals from batches of versioned records.

    Args:
        versions: Current and superseded versions of each key. A batch appends only rows that
            have a new key or supersede an existing version.
        totals: Sums per group. The first measure must be the group's key count.
        deduplicate: Returns the latest version of each key.
        to_measures: Maps each latest version to its contribution, in the columns of ``totals``.
    """

    def __init__(
        self,
        versions: VersionedTable,
        totals: VersionedTable,
        deduplicate: Resolver,
        to_measures: Callable[[DataFrame], DataFrame],
    ):
        self.versions, self.totals = versions, totals
        self._resolve = deduplicate
        self._contribution = to_measures

    def post(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch's new and updated rows to the totals and retract the rows they supersede.

        The totals are committed first, tagged with the batch ID. If the job stops before the
        versions are committed, the replay detects that ID and writes only the versions.
        """
        upserts_df, superseded_df = self.versions.changes(batch_df, self._resolve)
        if upserts_df.isEmpty():
            return
        if self.totals.last_batch != str(batch_id):
            group_keys = self.totals.table.key
            measures = self.totals.table.columns_except(*group_keys)
            retractions_df = self._contribution(superseded_df).withColumns(
                {c: -F.col(c) for c in measures}
            )
            combined_df = union_all(
                [self.totals.read(), self._contribution(upserts_df), retractions_df]
            )
            totals_df = combined_df.groupBy(*group_keys).agg(
                *(F.sum(c).alias(c) for c in measures)
            )
            self.totals.replace(
                totals_df.where(F.col(measures[0]) > 0), batch=str(batch_id)
            )
        self.versions.append(upserts_df, self._resolve)
