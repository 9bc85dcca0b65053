"""Helper for counting the rows that a job stages to scratch storage."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import ModuleType

import pytest

from rxmill.sources.scratch import stage


@contextmanager
def rows_staged_by(module: ModuleType) -> Iterator[list[int]]:
    """Yield a list that records the row count of each DataFrame ``module`` stages in the block."""
    row_counts: list[int] = []

    def stage_and_count(*args, **kwargs):
        staged_df = stage(*args, **kwargs)
        row_counts.append(staged_df.count())
        return staged_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, "stage", stage_and_count)
        yield row_counts
